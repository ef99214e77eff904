"""Orchestrate the analysis pipeline: nine jobs, run in dependency order.

Each job saves a run record once all its outputs are written. The record holds its settings, source
fingerprints and upstream run ids. On restart, finished jobs are skipped, while any job whose
settings or inputs have changed is rerun to avoid stale results.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.jobs import curated, economics, ingest, risk
from fleetwright.jobs.curated import INVOICES, LISTINGS, RENTALS
from fleetwright.jobs.ingest import Deliveries
from fleetwright.plans.summaries import union_all
from fleetwright.settings import Settings
from fleetwright.sources import filesystem, inventory, landed
from fleetwright.sources.datasets import Dataset, MissingOutputError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A step in the analysis pipeline. The first entry in ``outputs`` is its primary result."""

    name: str
    run: Callable[[Analysis], DataFrame]
    outputs: Sequence[Dataset]
    sources: Sequence[str] = ()
    needs: Sequence[str] = ()
    settings: Sequence[str] = ()


JOBS = (
    Job(
        "refresh_curated_tables",
        lambda ctx: ctx.load(),
        outputs=curated.OUTPUTS,
        sources=[INVOICES, LISTINGS, RENTALS],
        settings=["costs", "market"],
    ),
    Job(
        "profitability_review",
        lambda ctx: economics.profitability_review(
            ctx.spark, ctx.folder, ctx.settings.scenario
        ),
        outputs=economics.PROFITABILITY_OUTPUTS,
        needs=["refresh_curated_tables"],
        settings=["scenario"],
    ),
    Job(
        "price_factor_analysis",
        lambda ctx: economics.price_factor_analysis(ctx.listings(), ctx.folder),
        outputs=economics.PRICE_FACTOR_OUTPUTS,
        sources=[LISTINGS],
    ),
    Job(
        "price_model_training",
        lambda ctx: economics.price_model_training(
            ctx.listings(), ctx.folder, ctx.settings.training
        ),
        outputs=economics.PRICE_MODEL_OUTPUTS,
        sources=[LISTINGS],
        settings=["training"],
    ),
    Job(
        "economics_report",
        lambda ctx: economics.economics_report(ctx.spark, ctx.folder),
        outputs=[economics.ECONOMICS_SUMMARY, economics.ECONOMICS_TABLES],
        needs=["profitability_review", "price_model_training"],
    ),
    Job(
        "asset_features",
        lambda ctx: risk.asset_features(ctx.spark, ctx.folder, ctx.settings.windows),
        outputs=[risk.FEATURES],
        needs=["refresh_curated_tables"],
        settings=["windows"],
    ),
    Job(
        "asset_segmentation",
        lambda ctx: risk.asset_segmentation(
            ctx.spark, ctx.folder, ctx.settings.segmentation
        ),
        outputs=risk.SEGMENTATION_OUTPUTS,
        needs=["asset_features"],
        settings=["segmentation"],
    ),
    Job(
        "churn_model_selection",
        lambda ctx: risk.churn_model_selection(
            ctx.spark, ctx.folder, ctx.settings.training, ctx.settings.windows
        ),
        outputs=risk.CHURN_OUTPUTS,
        needs=["asset_segmentation"],
        settings=["training", "windows"],
    ),
    Job(
        "risk_report",
        lambda ctx: risk.risk_report(ctx.spark, ctx.folder),
        outputs=[risk.RISK_SUMMARY],
        needs=["churn_model_selection"],
    ),
)
JOBS_BY_NAME = {job.name: job for job in JOBS}


@dataclass(frozen=True)
class Analysis:
    """A resumable analysis pipeline that writes all its results to ``folder``.

    ``source`` is a folder of landed tables, or a ``Deliveries`` with the three raw file locations.
    """

    spark: SparkSession
    source: str | Deliveries
    folder: str
    settings: Settings = Settings()

    def load(self) -> DataFrame:
        """Rebuild the curated tables from the source."""
        from_files = isinstance(self.source, Deliveries)
        loader = (
            ingest.load_fleet_files if from_files else curated.refresh_curated_tables
        )
        return loader(
            self.spark,
            self.source,
            self.folder,
            self.settings.costs,
            self.settings.market,
        )

    def listings(self) -> DataFrame:
        """Read source listings for the price jobs, as curated listings lack equipment flags."""
        if isinstance(self.source, Deliveries):
            return ingest.read_listings(self.spark, self.source.listings, self.folder)
        return landed.listings(self.spark, self.source)

    def run(self, only: str | None = None, afresh: bool = False) -> DataFrame:
        """Run unfinished or stale jobs, or just the job ``only``, and return result row counts.

        ``afresh`` clears the selected jobs' run records first, forcing all of them to rerun.
        """
        if only is not None and only not in JOBS_BY_NAME:
            raise ValueError(
                f"unknown job {only!r}; choose from {', '.join(JOBS_BY_NAME)}"
            )
        selected_jobs = [job for job in JOBS if only in (None, job.name)]
        if afresh:
            for job in selected_jobs:
                self._write_record(job, {})
        for job in selected_jobs:
            if only is None and self._is_current(job):
                log.info("keeping %s", job.name)
            else:
                self._execute(job)
        return union_all(self._result_size(job) for job in selected_jobs)

    def is_finished(self, name: str) -> bool:
        """Return whether a job's outputs are complete and built from the latest upstream runs."""
        job = JOBS_BY_NAME[name]
        return (
            self._record(job).get("read") == self._runs_needed(job)
            and all(output.is_stored(self.spark, self.folder) for output in job.outputs)
            and all(map(self.is_finished, job.needs))
        )

    def _is_current(self, job: Job) -> bool:
        record = self._record(job)
        # A source deleted since the last run does not trigger a rerun.
        sources_unchanged = (
            self._sources(job).items() <= record.get("sources", {}).items()
        )
        config_unchanged = record.get("given") == self._given(job)
        return sources_unchanged and config_unchanged and self.is_finished(job.name)

    def _execute(self, job: Job) -> None:
        unfinished_deps = [name for name in job.needs if not self.is_finished(name)]
        if unfinished_deps:
            raise MissingOutputError(
                f"{job.name} needs a finished run of {', '.join(unfinished_deps)}"
            )
        log.info("running %s", job.name)
        self._write_record(job, {})
        record = {
            "run": uuid.uuid4().hex,
            "given": self._given(job),
            "sources": self._sources(job),
            "read": self._runs_needed(job),
        }
        job.run(self)
        self._write_record(job, record)

    def _sources(self, job: Job) -> dict[str, str]:
        from_files = isinstance(self.source, Deliveries)
        paths = (
            vars(self.source) if from_files else curated.landed_locations(self.source)
        )
        return {
            name: inventory.fingerprint(self.spark, paths[name])
            for name in job.sources
            if filesystem.exists(self.spark, paths[name])
        }

    def _given(self, job: Job) -> list[str]:
        return [
            str(self.source),
            *[repr(getattr(self.settings, section)) for section in job.settings],
        ]

    def _runs_needed(self, job: Job) -> dict[str, str | None]:
        return {name: self._record(JOBS_BY_NAME[name]).get("run") for name in job.needs}

    def _record_path(self, job: Job) -> str:
        return filesystem.join(self.folder, "_jobs", f"{job.name}.json")

    def _write_record(self, job: Job, record: dict) -> None:
        filesystem.write_text(self.spark, self._record_path(job), json.dumps(record))

    def _record(self, job: Job) -> dict:
        try:
            return json.loads(filesystem.read_text(self.spark, self._record_path(job)))
        except json.JSONDecodeError:
            return {}

    def _result_size(self, job: Job) -> DataFrame:
        return (
            job.outputs[0]
            .read(self.spark, self.folder)
            .agg(
                F.lit(JOBS.index(job) + 1).alias("step"),
                F.lit(job.name).alias("job"),
                F.count("*").alias("row_count"),
            )
        )
