"""Factors associated with daily rent. All operators are based on cleaned listings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import (
    round_statistic,
    round_amount,
    rounded_mean,
    rounded_stddev,
)
from fleetwright.functions.extremes import arg_max, arg_min
from fleetwright.operators.listings import get_equipment_flags
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.ordering import top_ranked, with_running_totals
from fleetwright.plans.quantiles import medians, quantiles
from fleetwright.plans.scratch import materialize
from fleetwright.plans.summaries import over_global_window, alias_columns, summary_rows
from fleetwright.schemas import PRICE

FACTORS = ("car_type", "fuel", "mileage_bin")
_ALL = "all"
_CONFIG_SCORE_COL = "config_score"

# Maps each numeric feature to a source column with the same rank order.
_RANK_SOURCE_COLUMNS = {
    PRICE: PRICE,
    "mileage": "mileage",
    "log_mileage": "mileage",
    "engine_power": "engine_power",
    _CONFIG_SCORE_COL: _CONFIG_SCORE_COL,
}
NUMERIC_FEATURES = tuple(_RANK_SOURCE_COLUMNS)


def factor_summary(listings: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Return the count, mean, median and standard deviation of rent for each factor level."""
    group_keys = ["factor", "level"]
    levels = listings.unpivot(PRICE, list(factors), *group_keys).filter(
        F.isnotnull("level")
    )
    stats = levels.groupBy(*group_keys).agg(
        F.count("*").alias("count"),
        rounded_mean(PRICE).alias("avg_rent"),
        rounded_stddev(PRICE).alias("std_rent"),
    )
    return stats.join(medians(levels, PRICE, "median", group_keys), group_keys).select(
        *group_keys,
        "count",
        "avg_rent",
        round_amount("median").alias("median_rent"),
        "std_rent",
    )


def config_lift(listings: DataFrame) -> DataFrame:
    """Compare the median rent with and without each equipment flag to the overall median.

    Missing flag columns are skipped. Results are sorted by lift in descending order.
    """
    flag_labels = {
        flag: F.when(F.col(flag) == 1, "yes").otherwise("no")
        for flag in get_equipment_flags(listings)
    }
    # Add a group containing all listings so the overall median needs no extra passes.
    labelled = listings.select(
        PRICE, *alias_columns({**flag_labels, _ALL: F.lit(_ALL)})
    )
    group_keys = ["feature", "value"]
    group_medians = quantiles(
        labelled.unpivot(PRICE, None, *group_keys),
        PRICE,
        {"median": 0.5},
        group_keys,
        "count",
    )

    median = F.col("median")
    is_overall = F.col("feature") == _ALL
    overall_median = over_global_window(F.max(F.when(is_overall, median)))
    lifts = group_medians.select(
        *group_keys,
        "count",
        round_amount(median).alias("median_rent"),
        round_amount(median - overall_median).alias("lift_vs_overall"),
    )
    return lifts.filter(~is_overall).orderBy(F.desc("lift_vs_overall"), *group_keys)


def average_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` with values replaced by ranks. Ties get the average; nulls stay null.

    Only distinct values are sorted, so even a heavily skewed value adds just one row to the sort.
    """
    ranked = df.select(*[F.col(name).cast("double") for name in columns])
    values = ranked.unpivot([], list(columns), "name", "value").filter(
        F.isnotnull("value")
    )
    value_counts = with_running_totals(
        values.groupBy("name", "value").count(), ["value"], ["count"], by=["name"]
    )
    average_rank = F.col("count_running") - (F.col("count") - 1) / 2
    ranks = materialize(
        value_counts.select("name", "value", average_rank.alias("_rank"))
    )
    for name in columns:
        column_ranks = ranks.filter(F.col("name") == name).select(
            F.col("value").alias(name), "_rank"
        )
        ranked = (
            join_lookup(ranked, column_ranks, [name])
            .withColumn(name, F.col("_rank"))
            .drop("_rank")
        )
    return ranked


def spearman_matrix(listings: DataFrame) -> DataFrame:
    """Compute Spearman correlations among rent and numeric factors; null for constant columns.

    Only ``config_score`` can be null. Pairs that include it are ranked over its non-null rows.
    """
    columns = list(dict.fromkeys(_RANK_SOURCE_COLUMNS.values()))
    ranks = average_ranks(listings, columns)
    scored_names = {name: name for name in columns}
    if not listings.filter(F.isnull(_CONFIG_SCORE_COL)).isEmpty():
        scored_names = {name: f"scored_{name}" for name in columns}
        scored_ranks = average_ranks(
            listings.filter(F.isnotnull(_CONFIG_SCORE_COL)), columns
        )
        ranks = ranks.unionByName(scored_ranks.withColumnsRenamed(scored_names), True)

    correlations = {}
    for x, y in combinations_with_replacement(columns, 2):
        pair = (
            (scored_names[x], scored_names[y])
            if _CONFIG_SCORE_COL in (x, y)
            else (x, y)
        )
        correlations[x, y] = correlations[y, x] = _safe_corr(*pair)
    matrix = [
        {
            "feature": F.lit(name),
            **{other: correlations[x, y] for other, y in _RANK_SOURCE_COLUMNS.items()},
        }
        for name, x in _RANK_SOURCE_COLUMNS.items()
    ]
    return summary_rows(ranks, matrix)


def _safe_corr(x: str, y: str) -> Column:
    """Aggregate Pearson's r to three decimals; null for constant columns, where ``corr`` fails."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    if x == y:
        return F.when(both_vary, 1.0)
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(
        both_vary, round_statistic(F.try_divide(F.regr_sxy(y, x), denominator), 3)
    )


def top_correlates(matrix: DataFrame, limit: int = 3) -> DataFrame:
    """Return the factors with the highest absolute correlation with rent."""
    candidates = matrix.filter((F.col("feature") != PRICE) & F.isnotnull(PRICE)).select(
        "feature", F.col(PRICE).alias("correlation")
    )
    return top_ranked(
        candidates, "rank", [F.abs("correlation").desc(), "feature"], limit
    )


def factor_highlights(
    matrix: DataFrame, summary: DataFrame, lifts: DataFrame
) -> DataFrame:
    """Return the top correlates, most and least expensive car types, and highest equipment lift."""
    correlates = top_correlates(matrix).select(
        F.concat(F.lit("correlate_"), "rank").alias("finding"),
        F.col("feature").alias("subject"),
        F.col("correlation").alias("value"),
    )
    car_types = summary.filter(F.col("factor") == "car_type").select(
        F.col("level").alias("subject"), F.col("median_rent").alias("value")
    )
    equipment = lifts.select(
        F.concat_ws("=", "feature", "value").alias("subject"),
        F.col("lift_vs_overall").alias("value"),
    )
    highest = arg_max("value", "subject")
    lowest = arg_min("value", "subject")
    return correlates.unionByName(
        _select_highlights(
            car_types, dearest_car_type=highest, cheapest_car_type=lowest
        )
    ).unionByName(_select_highlights(equipment, top_equipment=highest))


def _select_highlights(candidates: DataFrame, **aggregates: Column) -> DataFrame:
    aggregated = candidates.agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    findings = aggregated.unpivot([], list(aggregates), "finding", "pick").filter(
        F.isnotnull("pick")
    )
    return findings.select("finding", "pick.subject", "pick.value")
