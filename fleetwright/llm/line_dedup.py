"""Remove boilerplate lines that appear on many sites, using only column expressions.

Raw line frequency is a weak signal because one site can repeat its own text any number of times.
The distinct site count is more reliable. It is estimated for each line with a HyperLogLog sketch,
merged map-side before the shuffle, and computed exactly only for estimates near the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.columns import column, row_key, join_results
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.scratch import materialize, release

_TRIM_CHARS = " \t\r"


@dataclass(frozen=True)
class BoilerplateConfig:
    """Settings for boilerplate line detection.

    Attributes:
        min_sites: Minimum number of distinct sites a line must appear on to be boilerplate.
        spare_copies: Keep lines that occur only in exact duplicates of one text. This leaves a
            syndicated article intact for later deduplication instead of emptying every copy.
        sketch_bits: Sketch precision. Each sketch has up to ``2 ** sketch_bits`` registers.
        standard_errors: Estimates within this many standard errors of ``min_sites`` are replaced
            by exact counts.
    """

    min_sites: int = 5
    spare_copies: bool = False
    sketch_bits: int = 10
    standard_errors: float = 6.0

    @property
    def margin(self) -> int:
        """The error margin around ``min_sites``, in sites, within which exact counts are used."""
        relative_error = 1.04 / math.sqrt(2**self.sketch_bits)
        return math.ceil(self.standard_errors * relative_error * self.min_sites)


def remove_boilerplate(
    docs: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Remove boilerplate lines from each row of ``docs`` and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Every occurrence of a boilerplate line is removed. Other lines, including blank ones,
    keep their content and order, so a text containing only boilerplate becomes empty.

    Null or empty text is unchanged and has zero lines. Rows with a null site do not contribute to
    site counts but are still cleaned. Null and duplicate ids are supported, and duplicate rows are
    preserved. Runtime is linear in the text length.
    """
    key = row_key(id_column, text_column)
    text = column(text_column)
    lines = F.split(text, "\n")
    occurrences = materialize(line_occurrences(docs, key, lines, column(site_column)))
    removals = materialize(
        join_lookup(
            occurrences, find_boilerplate_lines(occurrences, config), ["line"], "semi"
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )
    release(occurrences)

    def build_output_columns(matched: Column) -> dict[str, Column]:
        masked_lines = F.zip_with(
            lines, _positions_to_mask(matched.positions), _null_if_removed
        )
        return {
            text_column: F.when(matched.isNull(), text).otherwise(
                F.array_join(masked_lines, "\n")
            ),
            "n_lines": F.when(text != "", F.size(lines)).otherwise(0).cast("long"),
            "n_removed": F.coalesce(F.array_size(matched.positions), F.lit(0)).cast(
                "long"
            ),
        }

    return join_results(docs, key, removals, build_output_columns)


def line_occurrences(
    docs: DataFrame, key: Column, lines: Column, site: Column
) -> DataFrame:
    """Return one row per non-blank line with its ``key``, ``position``, line hash and site hash."""
    exploded = docs.select(
        key.alias("key"),
        F.when(site.isNotNull(), F.xxhash64(site)).alias("site"),
        lines.alias("lines"),
    ).select("key", "site", F.posexplode_outer("lines").alias("position", "content"))
    content = F.btrim("content", F.lit(_TRIM_CHARS))
    return exploded.filter(content != "").select(
        "key", "site", "position", F.xxhash64(content).alias("line")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return boilerplate ``line`` hashes with ``n_sites`` and whether that count is ``exact``."""
    estimates = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", config.sketch_bits)).alias(
            "n_sites"
        ),
        F.count("site").alias("n_occurrences"),
        (F.min("key.digest") != F.max("key.digest")).alias("in_several_texts"),
    )
    if config.spare_copies:
        estimates = estimates.filter("in_several_texts")
    candidates = materialize(
        estimates.filter(F.col("n_occurrences") >= config.min_sites)
        .filter(F.col("n_sites") >= config.min_sites - config.margin)
        .select("line", "n_sites")
    )
    is_above_margin = F.col("n_sites") > config.min_sites + config.margin
    exact_counts = (
        join_lookup(
            occurrences,
            candidates.filter(~is_above_margin).select("line"),
            ["line"],
            "semi",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= config.min_sites)
    )
    approx_counts = candidates.filter(is_above_margin).withColumn("exact", F.lit(False))
    return approx_counts.unionByName(exact_counts.withColumn("exact", F.lit(True)))


def _positions_to_mask(positions: Column) -> Column:
    """Build a mask that is true at the sorted positions. Searching per line would be quadratic."""
    prev_positions = F.slice(F.array_prepend(positions, -1), 1, F.size(positions))

    def build_mask_segment(position: Column, prev_position: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(False), position - prev_position - 1), True
        )

    return F.flatten(F.zip_with(positions, prev_positions, build_mask_segment))


def _null_if_removed(line: Column, cut: Column) -> Column:
    return F.when(cut, None).otherwise(line)
