"""Data quality checks that count constraint violations, since Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import finite_or_null, total
from fleetwright.plans.summaries import union_all


@dataclass(frozen=True)
class TableConstraints:
    """The declared constraints of one table.

    ``parent`` declares a foreign key: every row must match that table's key on same-named columns.
    """

    key: Sequence[str]
    not_null: Sequence[str]
    parent: str | None = None


def control_totals(table_name: str, table: DataFrame, column: str) -> DataFrame:
    """Return one row with the table's row count and sum of ``column``, for load reconciliation."""
    return table.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        total(finite_or_null(column)).alias("control_total"),
    )


def constraint_audit(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return the violation count for each declared rule, including rules with no violations."""
    return union_all(
        violations.select(
            F.lit(table_name).alias("table_name"), "rule", "column_name", "violations"
        )
        for table_name in rules
        for violations in _audit_table(table_name, tables, rules)
    )


def _audit_table(
    table_name: str,
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, TableConstraints],
) -> Iterator[DataFrame]:
    table = tables[table_name]
    constraints = rules[table_name]
    dtypes = dict(table.dtypes)
    null_counts = [
        F.count_if(
            F.isnull(finite_or_null(column) if dtypes[column] == "double" else column)
        ).alias(column)
        for column in constraints.not_null
    ]
    null_violations = table.agg(*null_counts).unpivot(
        [], list(constraints.not_null), "column_name", "violations"
    )
    yield null_violations.withColumn("rule", F.lit("not_null"))

    duplicate_count = F.zeroifnull(F.sum(F.col("count") - 1))
    yield table.groupBy(*constraints.key).count().agg(
        *_violation_columns("unique", constraints.key, duplicate_count)
    )

    if constraints.parent:
        foreign_key = list(rules[constraints.parent].key)
        child_counts = table.groupBy(*foreign_key).count()
        orphans = child_counts.join(
            tables[constraints.parent].select(*foreign_key), foreign_key, "left_anti"
        )
        yield orphans.agg(
            *_violation_columns(
                "foreign_key", foreign_key, F.zeroifnull(F.sum("count"))
            )
        )


def _violation_columns(
    rule: str, columns: Sequence[str], violations: Column
) -> list[Column]:
    return [
        F.lit(rule).alias("rule"),
        F.lit(",".join(columns)).alias("column_name"),
        violations.alias("violations"),
    ]
