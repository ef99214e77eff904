"""Invoice reconciliation: every delivered invoice is booked, booked as a duplicate, or excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import finite_or_null, total
from fleetwright.functions.months import month_label, to_month_index
from fleetwright.operators.profit import cap_maintenance
from fleetwright.plans.lookup import join_lookup

UNDATED, RESENT = "undated", "resent"

_ARRIVAL_ORDER = ("received_at", "invoice_date", "amount", "carid")


def _prepare_invoice_entries(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        "invoice_id",
        "carid",
        "invoice_date",
        "received_at",
        F.coalesce(month_label(to_month_index("invoice_date")), F.lit(UNDATED)).alias(
            "month"
        ),
        F.zeroifnull(finite_or_null("grand_total")).alias("amount"),
    )


def find_invoice_exceptions(invoices: DataFrame) -> DataFrame:
    """Return excluded and resent invoices, each with its ``reason`` and number of ``copies``.

    An invoice is excluded if its vehicle or date is null. Among the remaining rows with the same
    ``invoice_id``, all but the first to arrive are marked as resent. Duplicates are found by
    aggregation, since a window partitioned by ``invoice_id`` would send a hot key to one task.
    """
    entries = _prepare_invoice_entries(invoices)
    exclusion_reason = F.when(F.isnull("carid"), "no vehicle").when(
        F.isnull("invoice_date"), "no date"
    )
    copy_count = F.count("*").alias("copies")
    arrival_key = F.struct(*_ARRIVAL_ORDER)
    excluded = (
        entries.filter(exclusion_reason.isNotNull())
        .groupBy(entries.columns)
        .agg(copy_count)
    )

    booked = entries.filter(exclusion_reason.isNull())
    invoice_counts = booked.groupBy("invoice_id").agg(
        copy_count, F.min(arrival_key).alias("first")
    )
    resent = (
        join_lookup(
            booked,
            invoice_counts.filter("copies > 1").drop("copies"),
            ["invoice_id"],
            "inner",
        )
        .groupBy(entries.columns)
        .agg(
            (F.count("*") - F.bool_or(arrival_key == F.col("first")).cast("int")).alias(
                "copies"
            )
        )
        .filter("copies > 0")
    )
    return excluded.unionByName(resent).withColumn(
        "reason", exclusion_reason.otherwise(RESENT)
    )


def reconcile(
    invoices: DataFrame,
    invoice_exceptions: DataFrame,
    vehicle_months: DataFrame,
    cap: float | None,
) -> DataFrame:
    """Reconcile delivered invoices, :func:`find_invoice_exceptions` and the cost table by month."""

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        copy_count = F.when(condition, F.col("copies"))
        amount = total(copy_count * F.col("amount"))
        return [
            F.sum(copy_count).alias(f"{prefix}_rows"),
            amount.alias(f"{prefix}_amount"),
        ]

    delivered_totals = (
        _prepare_invoice_entries(invoices)
        .groupBy("month")
        .agg(
            F.count("*").alias("delivered_rows"),
            total("amount").alias("delivered_amount"),
            F.count_if(F.isnotnull("carid") & F.isnotnull("invoice_date")).alias(
                "booked_rows"
            ),
        )
    )
    is_resent = F.col("reason") == RESENT
    maintenance = F.col("maintenance")
    exception_totals = invoice_exceptions.groupBy("month").agg(
        *build_aggregates("excluded", ~is_resent), *build_aggregates(RESENT, is_resent)
    )
    booked_totals = vehicle_months.groupBy("month").agg(
        total(maintenance).alias("booked_amount"),
        total(maintenance - cap_maintenance(maintenance, cap)).alias(
            "capped_off_amount"
        ),
    )
    joined = delivered_totals.join(exception_totals, "month", "left").join(
        booked_totals, "month", "left"
    )
    return joined.fillna(0).orderBy("month")
