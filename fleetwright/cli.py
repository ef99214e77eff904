"""Run the fleet jobs and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwright import schemas
from fleetwright.jobs import accounts, curated, ingest, monthly, risk
from fleetwright.jobs.analysis import JOBS_BY_NAME, Analysis
from fleetwright.jobs.cost_merge import CostTables
from fleetwright.jobs.listing_merge import CurrentListings
from fleetwright.queries import (
    activity,
    churn,
    clusters,
    estimates,
    fleet,
    loading,
    prices,
    profit,
    rentals,
    streams,
)
from fleetwright.session import build_session
from fleetwright.settings import (
    CostModel,
    Market,
    Scenario,
    Segmentation,
    Settings,
    Training,
    Windows,
)
from fleetwright.sources import filesystem, landed
from fleetwright.sources.deliveries import stream_files
from fleetwright.streaming import invoices, listings, workbooks
from fleetwright.streaming.arrivals import BATCH_BYTES, read_parquet_stream
from fleetwright.streaming.sinks import LiveTable, Sink

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

_QUERY_MODULES = (
    loading,
    fleet,
    profit,
    rentals,
    prices,
    activity,
    clusters,
    churn,
    streams,
    estimates,
)
QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

_INVOICE_STREAMS = {
    "monthly-maintenance": invoices.monthly_maintenance,
    "vehicles": invoices.vehicle_master,
    "city-activity": invoices.city_activity,
    "dormant-vehicles": invoices.dormant_vehicles,
}
_DELIVERIES_ARG_OPTIONS = {"nargs": 3, "metavar": ("INVOICES", "LISTINGS", "RENTALS")}

# Cost options: KEY=AMOUNT mappings with their key normalizers, then scalars with their parsers.
_COST_TABLES = {"list_prices": str.upper, "insurance": str.upper, "parking": str.lower}
_COST_VALUES = {
    "default_list_price": float,
    "default_insurance": float,
    "life_months": int,
    "residual_rate": float,
    "disposal_cutoff": date.fromisoformat,
}


def _costs(args: Arguments) -> CostModel:
    overrides = {
        name: {normalize_key(key): amount for key, amount in getattr(args, name)}
        for name, normalize_key in _COST_TABLES.items()
    }
    return CostModel().revised(
        **overrides, **{name: getattr(args, name) for name in _COST_VALUES}
    )


def _build_settings(args: Arguments) -> Settings:
    segments = {**Market().segments, **dict(args.car_types)}
    return Settings(
        costs=_costs(args),
        market=Market(segments, args.default_segment, args.days_per_month),
        scenario=Scenario(args.utilisation, args.cap_quantile),
        windows=Windows(*args.observe, *args.outcome),
        segmentation=Segmentation(
            bins=args.bins, clusters=args.clusters, seed=args.seed
        ),
        training=Training(
            seed=args.seed,
            test_share=args.test_share,
            ridge_alpha=args.alpha,
            forest_max_rows=args.forest_max_rows,
            concurrent_fits=args.concurrent_fits,
        ),
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the nine analysis jobs, resuming at the first unfinished one, or run a single job."""
    source = ingest.Deliveries(*args.files) if args.files else args.tables
    return Analysis(spark, source, args.output, _build_settings(args)).run(
        args.job, args.afresh
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Snapshot one month's tiers and churn review list from the curated tables."""
    monthly_costs = curated.COST_MONTHLY.read(spark, args.output)
    vehicles = curated.VEHICLE_ASSET.read(spark, args.output)
    monthly.refresh_snapshots(
        monthly_costs, args.output, args.month, args.month, _build_settings(args)
    )
    ranked = monthly.refresh_review_list(
        monthly_costs, vehicles, args.output, args.month, _build_settings(args)
    )
    return ranked.orderBy(ranked.churn_probability.desc())


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the whole fleet as of a given month using a saved churn model, without retraining."""
    model_path = args.model or filesystem.join(args.output, risk.CHURN_MODEL_FOLDER)
    monthly_costs = curated.COST_MONTHLY.read(spark, args.output)
    vehicles = curated.VEHICLE_ASSET.read(spark, args.output)
    ranked = monthly.score_fleet(
        monthly_costs,
        vehicles,
        model_path,
        args.output,
        args.month,
        _build_settings(args),
    )
    return ranked.orderBy("risk_rank")


def _lifetime(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export each vehicle's profit and payback up to a closing month, from the curated tables."""
    return accounts.lifetime_profit(
        spark, args.output, args.month, _build_settings(args).scenario
    )


def _restate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rerun the load and profit jobs with revised cost assumptions, into a separate folder."""
    raw_tables = landed.invoices(spark, args.tables), landed.listings(
        spark, args.tables
    )
    return accounts.restate_costs(*raw_tables, args.output, _build_settings(args))


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile all delivered invoices against the stored cost table, by month."""
    raw_invoices = landed.invoices(spark, args.tables)
    return accounts.reconcile_invoices(
        raw_invoices, args.output, _build_settings(args).scenario
    )


def _audit_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate delivered files without loading them, and list those with problems."""
    file_audit = ingest.audit_deliveries(spark, ingest.Deliveries(*args.files))
    return file_audit.filter("status <> 'ok' OR rows_rejected > 0").orderBy(
        "source", "file_name"
    )


def _audit_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the constraint violations in the curated tables."""
    return curated.audit_constraints(spark, args.output)


def _merge_invoices(spark: SparkSession, args: Arguments) -> DataFrame:
    """Idempotently merge a Parquet delivery of invoices into the vehicle and cost tables."""
    tables = CostTables(spark, args.output, _costs(args))
    tables.merge(args.name, landed.read_checked(spark, args.source, schemas.INVOICES))
    return tables.cost_monthly()


def _merge_listings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a Parquet delivery of listing updates into the current listings."""
    current_listings = CurrentListings(spark, args.output)
    if args.base:
        current_listings.load(landed.read_checked(spark, args.base, schemas.LISTINGS))
    current_listings.merge(
        landed.read_checked(spark, args.source, schemas.LISTING_UPDATES)
    )
    return current_listings.read()


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job that updates a table from new files in a folder."""
    sink = (
        Sink(args.output, {"processingTime": args.every})
        if args.every
        else Sink(args.output)
    )
    return _start_stream(spark, args, sink).drained()


def _start_stream(spark: SparkSession, args: Arguments, sink: Sink) -> LiveTable:
    if args.job == "workbooks":
        return workbooks.start_invoice_ingest(
            stream_files(spark, args.source, args.batch_files), sink
        )
    if args.job == "prices":
        updates = read_parquet_stream(
            spark, args.source, schemas.LISTING_UPDATES, args.batch_bytes
        )
        return listings.start_price_scoring(updates, sink, args.model)
    invoice_stream = read_parquet_stream(
        spark, args.source, schemas.INVOICES, args.batch_bytes
    )
    if args.job == "cost-alerts":
        return invoices.start_cost_alerts(invoice_stream, sink, args.cap)
    return _INVOICE_STREAMS[args.job](invoice_stream, sink)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query against a folder of landed tables."""
    return QUERIES[args.name](spark, args.tables)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over the curated tables and the view vehicle_monthly_tco."""
    curated.register_views(spark, args.output)
    return spark.sql(args.statement)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=")
    return key, value


def _keyed_amount(text: str) -> tuple[str, float]:
    key, amount = _pair(text)
    return key, float(amount)


def _add_cost_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("cost assumptions")
    amount_options = {
        "nargs": "+",
        "type": _keyed_amount,
        "default": [],
        "metavar": "KEY=AMOUNT",
    }
    for name in (*_COST_TABLES, *_COST_VALUES):
        flag = "--" + name.replace("_", "-")
        default = getattr(CostModel(), name)
        if name in _COST_TABLES:
            group.add_argument(flag, help=f"changes to {default}", **amount_options)
        else:
            group.add_argument(
                flag, type=_COST_VALUES[name], default=default, help="%(default)s"
            )


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    _add_cost_arguments(parser)
    default = Settings()
    observation_window = (default.windows.observe_start, default.windows.observe_end)
    outcome_window = (default.windows.outcome_start, default.windows.outcome_end)
    group = parser.add_argument_group("assumptions")
    for flag, months in (
        ("--observe", observation_window),
        ("--outcome", outcome_window),
    ):
        group.add_argument(
            flag, nargs=2, metavar="YYYY-MM", default=months, help="%(default)s"
        )
    group.add_argument(
        "--car-types", nargs="+", type=_pair, default=[], metavar="TYPE=SEGMENT"
    )
    for flag, value in (
        ("--default-segment", default.market.default_segment),
        ("--days-per-month", default.market.days_per_month),
        ("--forest-max-rows", default.training.forest_max_rows),
        ("--concurrent-fits", default.training.concurrent_fits),
        ("--utilisation", default.scenario.utilisation),
        ("--cap-quantile", default.scenario.cap_quantile),
        ("--bins", default.segmentation.bins),
        ("--clusters", default.segmentation.clusters),
        ("--test-share", default.training.test_share),
        ("--alpha", default.training.ridge_alpha),
        ("--seed", default.training.seed),
    ):
        group.add_argument(flag, type=type(value), default=value, help="%(default)s")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, requires_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--show", type=int, default=50, help="rows of the result to print"
        )
        if requires_output:
            subparser.add_argument(
                "--output", required=True, help="folder of stored results"
            )
        return subparser

    run = add_command("run", _run)
    source_group = run.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder of landed tables")
    source_group.add_argument(
        "--files", help="folders of delivered files", **_DELIVERIES_ARG_OPTIONS
    )
    run.add_argument(
        "--job", choices=JOBS_BY_NAME, metavar="JOB", help="one of %(choices)s"
    )
    run.add_argument(
        "--afresh", action="store_true", help="also rerun the finished jobs"
    )
    _add_settings_arguments(run)

    for name, command in (
        ("refresh", _refresh),
        ("score", _score),
        ("lifetime", _lifetime),
    ):
        month_parser = add_command(name, command)
        month_parser.add_argument("month", metavar="YYYY-MM")
        if command is _score:
            month_parser.add_argument(
                "--model", help="a stored churn model, by default that of --output"
            )
        _add_settings_arguments(month_parser)
    for name, command in (("restate", _restate), ("reconcile", _reconcile)):
        tables_parser = add_command(name, command)
        tables_parser.add_argument(
            "--tables", required=True, help="folder of landed tables"
        )
        _add_settings_arguments(tables_parser)

    audit_files = add_command("audit-files", _audit_files, requires_output=False)
    audit_files.add_argument("--files", required=True, **_DELIVERIES_ARG_OPTIONS)
    add_command("audit-tables", _audit_tables)
    add_command("sql", _sql).add_argument("statement")

    merge_invoices = add_command("merge-invoices", _merge_invoices)
    merge_invoices.add_argument(
        "name", help="name of the delivery; a known one is skipped"
    )
    merge_invoices.add_argument("source")
    _add_cost_arguments(merge_invoices)

    merge_listings = add_command("merge-listings", _merge_listings)
    merge_listings.add_argument("source")
    merge_listings.add_argument("--base", help="listings to load before the updates")

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job", choices=[*_INVOICE_STREAMS, "cost-alerts", "prices", "workbooks"]
    )
    stream.add_argument("source")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--batch-files", type=int, default=1000, help="most workbooks in a batch"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="else, most bytes"
    )
    stream.add_argument(
        "--cap", type=float, help="for cost-alerts: the monthly maintenance cap"
    )
    stream.add_argument("--model", help="for prices: a stored price_model.json")

    query = add_command("query", _query, requires_output=False)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--tables", required=True, help="folder of landed tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _stream:
        for job, option in (("cost-alerts", "cap"), ("prices", "model")):
            if args.job == job and getattr(args, option) is None:
                parser.error(f"the {job} stream needs --{option}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetwright").setLevel(logging.INFO)
    try:
        args.command(build_session(), args).show(args.show, truncate=False)
    except FileNotFoundError as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
