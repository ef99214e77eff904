"""Operator tests with hand-calculated expected values and non-default settings."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.operators import (
    activity,
    cities,
    costs,
    listings,
    price_factors,
    profit,
    quality,
    rentals,
    tiers,
    vehicles,
)
from fleetwright.operators.market import listing_table
from fleetwright.settings import CostModel, Scenario, Windows
from tests.support import (
    make_df,
    make_invoice,
    make_listing,
    collect_rows,
    collect_sorted_rows,
)

PANEL_SCHEMA = "vehicle_id string, month string, maintenance double"


def test_vehicle_attributes_use_earliest_non_null_value(spark):
    records = [
        make_invoice(1, None, brand="undated", model="only undated"),
        make_invoice(1, "2021-03-01", segment="D", city_id=2, brand="later"),
        make_invoice(
            1, "2021-01-31", invoice_id=9, city_id=1, brand="A", fuel_type="Z"
        ),
        make_invoice(1, "2021-01-31", invoice_id=8, brand="B"),
        make_invoice(1, "2021-01-31", invoice_id=9, fuel_type=""),
    ]
    invoices = make_df(spark, schemas.INVOICES, records)
    assert collect_rows(vehicles.vehicle_asset(invoices)) == [
        ("1", "B", "only undated", "D", "", None, 1, None, date(2021, 1, 1))
    ]
    assert collect_rows(
        vehicles.vehicle_asset(invoices.drop("invoice_id")), "brand"
    ) == [("A",)]


def test_prices_use_segment_and_year_and_disposals_use_cutoff(spark):
    records = [
        make_invoice(1, "2021-12-31 23:59:59", segment="b", model_year=2020),
        make_invoice(2, "2022-01-01", segment="E", model_year=2005),
        make_invoice(3, "2020-06-01", segment="Z", model_year=2018),
    ]
    master = vehicles.vehicle_master(make_df(spark, schemas.INVOICES, records))
    prices = dict(collect_rows(master, "vehicle_id", "purchase_price"))
    assert prices == {"1": 20800, "2": 38250, "3": 25000}
    assert collect_sorted_rows(vehicles.disposals(master)) == [
        ("1", date(2021, 12, 31), 7280.0),
        ("3", date(2020, 6, 1), 8750.0),
    ]


def test_costs_use_custom_cost_model(spark):
    model = CostModel(
        list_prices={"X": 12_000.6},
        life_months=12,
        residual_rate=0.5,
        insurance={},
        default_insurance=9.5,
        parking={"large": 3, "medium": 2, "small": 1},
    )
    invoices = make_df(
        spark,
        schemas.INVOICES,
        [make_invoice(1, "2021-01-05", segment="x", model_year=2018)],
    )
    tco_df = costs.ownership_cost_from_invoices(invoices, model)
    assert collect_rows(tco_df, *schemas.COST_COMPONENTS, "total_cost") == [
        (500.02, 9.5, 100, 2, 611.52)
    ]


@pytest.mark.parametrize(
    "sizes, expected",
    [
        ([9, 9, 5, 1], ["large", "large", "small", "small"]),
        ([9, 7, 5, 1], ["large", "medium", "small", "small"]),
        ([3, 2, 1], ["large", "small", "small"]),
        ([0], ["large"]),
    ],
)
def test_cities_of_equal_size_share_the_higher_tier(spark, sizes, expected):
    counts = make_df(spark, "city_id bigint, vehicle_cnt bigint", enumerate(sizes))
    assert collect_sorted_rows(cities.assign_tiers(counts), "city_id", "tier") == list(
        enumerate(expected)
    )


def test_maintenance_cap_interpolates_and_preserves_nulls(spark):
    monthly_df = make_df(
        spark, "maintenance double", zip([1.0, 2.0, 3.0, 4.0, 1000.0, None])
    )
    (cap,) = profit.maintenance_caps(monthly_df, 0.99)
    capped_df = monthly_df.select(profit.cap_maintenance(F.col("maintenance"), cap))
    assert collect_rows(capped_df) == list(zip([1.0, 2.0, 3.0, 4.0, 960.16, None]))


def test_city_without_benchmark_has_costs_but_null_profit_and_sorts_last(spark):
    records = [
        make_invoice(1, "2021-01-05", segment="F", model_year=2018, city_id=1),
        make_invoice(2, "2021-01-05", segment="C", model_year=2018, city_id=2),
    ]
    inputs = profit.ProfitInputs.from_raw(
        make_df(spark, schemas.INVOICES, records),
        make_df(spark, schemas.LISTINGS, [make_listing(1, 40.0)]),
    )
    totals = profit.profit_totals(inputs.monthly_profit(Scenario(utilisation=0.5)))
    assert collect_rows(profit.segment_profitability(totals)) == [
        ("C", 1, 1, 270.83, 100.0, 700.83, 600.0, -100.83, -0.168, True)
    ]
    city_profit_df = profit.city_profitability(totals)
    assert collect_rows(
        city_profit_df, "city_id", "avg_total_cost", "avg_est_profit"
    ) == [
        (2, 700.83, -100.83),
        (1, 1210.0, None),
    ]


def test_cleaning_drops_only_invalid_listings(spark):
    records = [
        make_listing(1, 0.0),
        make_listing(2, 500.0),
        make_listing(3, math.nan),
        make_listing(4, 80.0, mileage=-1.0),
        make_listing(5, 80.0, mileage=math.nan),
        make_listing(6, 80.0, engine_power=0.0),
        make_listing(7, 80.0, engine_power=math.inf),
        *[make_listing(10 + n, 499.99, mileage=n * 10.0) for n in range(5)],
    ]
    cleaned = listings.clean_listings(make_df(spark, schemas.LISTINGS, records))
    bins = ["Q1_low", "Q1_low", "Q2", "Q3", "Q4_high"]
    assert collect_sorted_rows(cleaned, "listing_id", "mileage_bin") == list(
        enumerate(bins, start=10)
    )


def test_price_factors_skip_missing_flag_columns(spark):
    records = [
        make_listing(n, 50.0 + n, mileage=-n + 9.0, has_gps=n > 1) for n in range(4)
    ]
    listings_df = make_df(spark, schemas.LISTINGS, records)
    no_flags_df = listings.clean_listings(listing_table(listings_df))
    assert price_factors.config_lift(no_flags_df).isEmpty()
    matrix = price_factors.spearman_matrix(no_flags_df)
    assert collect_rows(matrix)[0] == (schemas.PRICE, 1.0, -1.0, -1.0, None, None)

    gps_only_df = listings.clean_listings(
        listings_df.select(*schemas.LISTING_TABLE, "has_gps")
    )
    assert collect_rows(price_factors.config_lift(gps_only_df)) == [
        ("has_gps", "yes", 2, 52.5, 1.0),
        ("has_gps", "no", 2, 50.5, -1.0),
    ]


def test_spearman_correlation_excludes_null_scores_pairwise(spark):
    scores = [0, 1, None, None, None, None, None, 2]
    rows = [(1.0 + i, i * 5 % 8.0, i % 3.0, score) for i, score in enumerate(scores)]
    schema = (
        f"{schemas.PRICE} double, mileage double, engine_power double, config_score int"
    )
    cleaned = make_df(spark, schema, rows)
    expected = cleaned.toArrow().to_pandas().corr("spearman").round(3)
    matrix = (
        price_factors.spearman_matrix(cleaned)
        .toArrow()
        .to_pandas()
        .set_index("feature")
    )
    assert matrix.config_score[schemas.PRICE] == 1
    assert matrix.loc[expected.index, expected.columns].to_dict() == expected.to_dict()


def test_rfm_and_trend_features_for_single_vehicle(spark):
    monthly_df = make_df(
        spark,
        PANEL_SCHEMA,
        [("1", "2021-09", 100.0), ("1", "2021-10", 200.0), ("1", "2022-04", 300.0)],
    )
    assert collect_rows(activity.rfm_features(monthly_df)) == [
        ("1", 3, 600, 200, 300, 100, 2, 10, 0.3)
    ]
    assert collect_rows(activity.trend_features(monthly_df)) == [
        ("1", 1, 300, 1, 300, 1, 100, 2, 500, 4.96, 1.5)
    ]


def test_churn_label_depends_only_on_outcome_window(spark):
    active_months = {
        "late": ["2022-06", "2023-03"],
        "stays": ["2022-06", "2023-02"],
        "new": ["2022-07"],
    }
    monthly_df = make_df(
        spark,
        PANEL_SCHEMA,
        [(name, month, 0.0) for name in active_months for month in active_months[name]],
    )

    def get_churn_labels(windows):
        return dict(
            collect_rows(
                activity.labelled_features(monthly_df, windows), "vehicle_id", "churned"
            )
        )

    assert get_churn_labels(Windows()) == {"late": 1, "stays": 0}
    later_windows = Windows("2022-01", "2022-12", "2023-03", "2023-04")
    assert get_churn_labels(later_windows) == {"late": 0, "stays": 1, "new": 1}


@pytest.mark.parametrize(
    "bins, scores", [(4, [1, 1, 2, 3, 4, 4]), (2, [1, 1, 1, 2, 2, 2])]
)
def test_ties_are_broken_lexicographically_by_vehicle_id(spark, bins, scores):
    ids = ["1", "10", "11", "2", "20", "3"]
    schema = (
        "vehicle_id string, recency_months bigint, frequency bigint, monetary double"
    )
    scored = tiers.with_tiers(
        make_df(spark, schema, [(vehicle_id, 0, 1, 5.0) for vehicle_id in ids]), bins
    )
    labels = ["low_activity_review"] * 3 + ["high_spend_active"] * 3
    result = collect_sorted_rows(
        scored, "vehicle_id", *tiers.SCORE_COLUMNS, "asset_tier"
    )
    assert result == list(zip(ids, scores, scores, scores, labels))


def test_rental_chains_handle_long_paths_fan_out_and_cycles(spark):
    parents = {n: n - 1 for n in range(1, 3000)}
    parents |= {n: 1 for n in range(10_000, 12_000)}
    parents |= {
        20_000: 20_000,
        20_001: 20_000,
        30_000: 30_001,
        30_001: 30_002,
        30_002: 30_000,
    }
    records = [
        (rental, 1, None, None, None, previous, 2.0)
        for rental, previous in parents.items()
    ]
    chains = rentals.rental_chains(make_df(spark, schemas.RENTAL_ACTIVITY, records))
    expected = [(n, 1, n - 1, 2.0 * (n - 1)) for n in range(1, 3000)]
    expected += [(n, 1, 1, 2.0) for n in range(10_000, 12_000)]
    expected += [(n, None, None, None) for n in parents if n >= 20_000]
    assert collect_sorted_rows(chains) == expected


def test_constraint_audit_counts_each_violation_type(spark):
    tables = {
        "cars": make_df(
            spark, "car string, price double", [("a", math.nan), ("a", 1.0), ("", None)]
        ),
        "bills": make_df(
            spark, "car string, month string", [("a", "x"), ("b", "x"), ("b", "y")]
        ),
    }
    constraints = {
        "cars": quality.TableConstraints(["car"], ["car", "price"]),
        "bills": quality.TableConstraints(["car", "month"], ["month"], parent="cars"),
    }
    assert collect_sorted_rows(quality.constraint_audit(tables, constraints)) == [
        ("bills", "foreign_key", "car", 2),
        ("bills", "not_null", "month", 0),
        ("bills", "unique", "car,month", 0),
        ("cars", "not_null", "car", 0),
        ("cars", "not_null", "price", 2),
        ("cars", "unique", "car", 1),
    ]
