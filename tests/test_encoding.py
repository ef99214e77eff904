"""Tests for fitting feature scaling on wide inputs and repartitioning training data."""

import numpy as np
import pytest

from fleetwright.models.encoding import Encoder, repartition_deterministically


def test_wide_aggregation_uses_whole_stage_codegen(spark, monkeypatch):
    factors = {f"times_{factor}": factor for factor in range(25)}
    df = spark.range(50).selectExpr(
        *[f"id * {n} AS {name}" for name, n in factors.items()]
    )
    plans = []

    def first_with_plan_capture(summary_df):
        (row,) = summary_df.collect()
        plans.append(summary_df._jdf.queryExecution().executedPlan().toString())
        return row

    monkeypatch.setattr(type(df), "first", first_with_plan_capture)
    encoder = Encoder.fit(df, list(factors))
    assert plans and all("*(1) HashAggregate" in plan for plan in plans)
    assert encoder.learned_rows == 50 and encoder.columns == list(factors)
    for name, factor in factors.items():
        assert encoder.means[name] == pytest.approx(24.5 * factor)
        assert encoder.deviations[name] == pytest.approx(np.arange(50).std() * factor)


@pytest.mark.parametrize(
    ("count", "small_rows", "partitions"),
    [
        (100, 2000, 2),
        (13_000, 2000, 7),
        (50_000, 2000, 8),
        (1_300_000, 25_000, 8),
        (2_500_000, 25_000, 10),
    ],
)
def test_training_partition_count_scales_with_row_count(
    spark, count, small_rows, partitions
):
    df = repartition_deterministically(spark.range(count), "id", count, small_rows)
    sizes = (
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count().collect()
    )
    assert len(sizes) == partitions and sum(size for _, size in sizes) == count
