"""Test query results for a small synthetic fleet against hand-calculated values.

Segment B has a monthly rental price of 600 and revenue of 390; for segment C these are 1,500 and
975. City 1 is in the large tier and the others are in the small tier. The maintenance cap derived
from the eight monthly amounts is 1,874.
"""

import math
from datetime import date
from functools import partial

import pytest

from fleetwright.jobs import accounts, curated, economics
from fleetwright.operators import costs, reports
from fleetwright.plans.parallel import run_concurrently
from fleetwright.queries import activity, fleet, loading, prices, profit, rentals
from fleetwright.settings import CostModel, Settings
from fleetwright.sources import landed
from tests.support import (
    make_df,
    make_invoice,
    write_landed_tables,
    make_listing,
    collect_rows,
    collect_sorted_rows,
)

INVOICES = [
    make_invoice(
        1, "2022-05-15", 100.0, invoice_id=1, segment="C", city_id=1, model_year=2018
    ),
    *[make_invoice(1, "2022-06-15", 100.0, invoice_id=2, city_id=1)] * 2,
    make_invoice(1, "2022-07-15", 50.0, invoice_id=3, city_id=1),
    make_invoice(
        2, "2021-01-15", 10.01, invoice_id=4, segment="B", city_id=1, model_year=2018
    ),
    make_invoice(2, "2021-12-15", 2000.0, invoice_id=5, city_id=1),
    make_invoice(3, "2022-06-15", 30.0, invoice_id=1, segment="B", city_id=2),
    make_invoice(
        4, "2021-06-15", 20.0, invoice_id=6, segment="c", city_id=3, model_year=2018
    ),
    make_invoice(5, "2020-01-15", -5.0, invoice_id=7, model_year=2018),
    make_invoice(None, "2021-06-01", 0.01, invoice_id=6, city_id=3),
    make_invoice(None, "2021-07-15", math.nan, invoice_id=8, city_id=3),
    make_invoice(1, None, 7.0, invoice_id=9),
]
LISTINGS = [
    make_listing(1, 20.0, mileage=400.0, car_type="hatchback"),
    make_listing(2, 40.0, mileage=300.0),
    make_listing(3, 50.0, mileage=200.0),
    make_listing(4, 60.0, mileage=100.0, has_gps=True),
    make_listing(5, None),
]
RENTALS = [
    *[(1, 10, "mobile", "ended", 90.0, None, None)] * 2,
    (2, 10, "mobile", "ended", -10.0, 1, 30.0),
    (3, 11, "mobile", "canceled", 500.0, 1, 120.0),
    (4, 11, "mobile", "Ended", math.nan, 2, None),
    (5, 12, None, "ended", None, 4, 0.0),
    (6, 12, None, None, 5.0, 6, 0.0),
    (7, 12, "connect", "ended", 0.0, 99, 0.0),
]

EXPECTED = {
    fleet.segment_raw_cost: [
        ("B", 2, 216.67, 680.0, 1521.68),
        ("C", 1, 270.83, 116.67, 717.5),
        ("c", 1, 270.83, 20.0, 520.83),
        (None, 1, 270.83, -5.0, 535.83),
    ],
    fleet.top_cost_cities: [
        (1, 1, 2, 1039.17, 472),
        (2, 3, 1, None, 30),
        (3, 2, 1, 520.83, 20),
    ],
    fleet.city_factor: [
        (1, "2021-01", 1, 10.01, 1350, 1.143),
        (1, "2021-12", 1, 2000, 1350, 1.143),
        (1, "2022-05", 1, 100, 1350, 1.143),
        (1, "2022-06", 1, 100, 1350, 1.143),
        (1, "2022-07", 1, 50, 1350, 1.143),
        (2, "2022-06", 1, 30, 1350, 1.143),
        (3, "2021-06", 1, 10, 1350, 1.143),
        (3, "2021-07", 0, None, 1350, 0),
    ],
    profit.segment_cost_breakdown: [
        ("B", 216.67, 638, 120, 146.67, 266.67),
        ("C", 270.83, 116.67, 150, 180, 330),
    ],
    profit.segment_city_profitability: [
        (1, "B", "large", 1, 2, 0.5, 1458.675, -1068.675, -1068.675 / 390),
        (1, "C", "large", 1, 3, 0.5, 2152.49 / 3, 772.51 / 3, 772.51 / 2925),
    ],
    profit.vehicle_cost_audit: [
        ("2", "B", 2, 1, 2, 2010.01, 2000, 1005.005, 126),
        ("3", "B", 1, 0, 0, 30, 30, 30, 0),
    ],
    profit.profit_extremes: [
        ("C", 257.5, 0.264, "B", -1068.68, 1, -272.97, 1, -272.97)
    ],
    profit.vehicle_lifetime_profit: [
        ("1", "C", False, 11, 2979.13, 1650, 350, 1980, 10725, 3765.87, None),
        ("2", "B", True, 13, 2816.71, 1560, 1884.01, 2340, 5070, -3530.72, None),
        ("3", "B", False, 10, None, 1200, 30, 800, 3900, None, None),
        ("4", "c", True, 2, 541.66, 300, 20, 160, None, None, None),
        ("5", None, True, 2, 541.66, 300, -5, 240, None, None, None),
    ],
    profit.cost_assumption_restatement: [
        ("1", "C", 25000, 364.58, 150, 210, None, None, 3, 401.26, -371.25),
        (
            "2",
            "B",
            21000,
            306.25,
            120,
            210,
            date(2021, 12, 15),
            6300,
            2,
            -2376.51,
            -239.16,
        ),
        ("3", "B", None, None, 120, 80, date(2022, 6, 15), None, 1, None, None),
        ("4", "c", 25000, 364.58, 150, 80, date(2021, 6, 15), 7500, 1, None, None),
        ("5", None, 26000, 379.17, 160, 120, date(2020, 1, 15), 7800, 1, None, None),
    ],
    loading.invoice_reconciliation: [
        ("2020-01", 1, -5, 0, 0, 1, -5, 0, 0, 0),
        ("2021-01", 1, 10.01, 0, 0, 1, 10.01, 0, 0, 0),
        ("2021-06", 2, 20.01, 1, 0.01, 1, 20, 0, 0, 0),
        ("2021-07", 1, 0, 1, 0, 0, 0, 0, 0, 0),
        ("2021-12", 1, 2000, 0, 0, 1, 2000, 0, 0, 126),
        ("2022-05", 1, 100, 0, 0, 1, 100, 0, 0, 0),
        ("2022-06", 3, 230, 0, 0, 3, 230, 2, 130, 0),
        ("2022-07", 1, 50, 0, 0, 1, 50, 0, 0, 0),
        ("undated", 1, 7, 1, 7, 0, 0, 0, 0, 0),
    ],
    rentals.rental_completion: [
        ("connect", 1, 1, 1, 0, 1, 0, 0),
        ("mobile", 4, 2, 2, 1, 0.5, 0.5, 40),
        (None, 2, 1, 1, 0, 0.5, None, None),
    ],
    rentals.rental_turnaround: [
        (2, 10, "ended", 1, 30, 90, 60),
        (3, 11, "canceled", 1, 120, 90, 0),
        (4, 11, "Ended", 2, None, -10, None),
        (5, 12, "ended", 4, 0, None, None),
    ],
    activity.rfm_describe: [
        ("frequency", 4, 1.5, 0.58, 1, 1, 1.5, 2, 2),
        ("monetary", 4, 590, 955.52, 20, 27.5, 165, 727.5, 2010.01),
        ("recency_months", 4, 4.5, 5.74, 0, 0, 3, 7.5, 12),
    ],
    activity.rfm_by_churn: [(0, 1, 0.25, 0, 2, 300), (1, 3, 0.75, 6, 1.33, 686.67)],
    prices.price_factor_highlights: [
        ("cheapest_car_type", "hatchback", 20),
        ("correlate_1", "log_mileage", -1),
        ("correlate_2", "mileage", -1),
        ("correlate_3", "config_score", 0.775),
        ("dearest_car_type", "sedan", 50),
        ("top_equipment", "has_gps=yes", 15),
    ],
}


def approx_rows(rows):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value

    return [tuple(map(approx_if_float, row)) for row in rows]


def run_queries(spark, tables, queries):
    def run_query(query):
        return query, collect_sorted_rows(query(spark, tables))

    return dict(
        run_concurrently(
            spark, *[partial(run_query, query) for query in queries], at_once=5
        )
    )


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    return write_landed_tables(
        data_dir,
        maintenance_invoices=INVOICES,
        rental_listings=LISTINGS,
        rentals=RENTALS,
    )


@pytest.fixture(scope="module")
def results(spark, tables):
    return run_queries(spark, tables, EXPECTED)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert results[query] == approx_rows(EXPECTED[query])


def test_scenario_sensitivity_worst_case(spark, tables):
    scenarios = collect_sorted_rows(profit.scenario_sensitivity(spark, tables))
    segment_b_cost = 570.83 + (10.01 + 1370) / 2
    segment_c_cost = 668.54 + 350 / 3
    expected = [
        (
            50,
            48,
            95,
            "B",
            2,
            segment_b_cost,
            300 - segment_b_cost,
            True,
            segment_b_cost / 600,
        ),
        (
            50,
            48,
            95,
            "C",
            3,
            segment_c_cost,
            750 - segment_c_cost,
            True,
            segment_c_cost / 1500,
        ),
    ]
    assert len(scenarios) == 54 and scenarios[:2] == approx_rows(expected)


def test_tier_migration_tracks_transitions_and_window_exits(spark, tables):
    transitions = collect_sorted_rows(activity.tier_migration(spark, tables))
    assert [row for row in transitions if row[0] == "2022-07" or "absent" in row] == [
        ("2022-07", "high_spend_active", "high_cost_dormant", 1, 0.5),
        ("2022-07", "high_spend_active", "high_spend_active", 1, 0.5),
        ("2022-07", "low_activity_review", "low_activity_review", 2, 1.0),
        ("2022-12", "low_activity_review", "absent", 1, 0.5),
    ]


def test_monthly_margin_of_645_pays_back_25350_in_month_40(spark, tables, folder):
    raw_dfs = landed.invoices(spark, tables), landed.listings(spark, tables)
    curated.store_profit_inputs(*raw_dfs, folder)
    payback_df = accounts.lifetime_profit(spark, folder, "2030-01").dropna(
        subset="payback_month"
    )
    assert collect_rows(payback_df, "vehicle_id", "payback_month") == [("1", "2025-07")]


def test_restatement_uses_same_city_tiers_for_both_cost_models(spark, tables, folder):
    raw_dfs = landed.invoices(spark, tables), landed.listings(spark, tables)
    flat_parking_model = CostModel().revised(
        parking=dict.fromkeys(("large", "medium", "small"), 100)
    )
    previous_model = CostModel().revised(
        parking={"large": 300}, list_prices={"B": 26000}
    )
    restated_df = accounts.restate_costs(
        *raw_dfs, folder, Settings(costs=flat_parking_model), previous_model
    )
    columns = (
        "vehicle_id",
        "segment",
        "purchase_price",
        "parking",
        "est_profit",
        "profit_change",
    )
    assert collect_sorted_rows(restated_df, *columns) == [
        ("1", "C", 25000, 100, 1012.51, 600),
        ("2", "B", 20000, 100, -1977.35, 530),
        ("3", "B", None, 100, None, None),
        ("4", "c", 25000, 100, None, None),
        ("5", None, 25000, 100, None, None),
    ]
    assert all(
        export.is_stored(spark, folder) for export in economics.PROFITABILITY_OUTPUTS
    )
    assert economics.PROFIT_DETAIL.read(spark, folder).count() == 8


def test_restatement_is_empty_without_invoices(spark, empty_dir):
    assert profit.cost_assumption_restatement(spark, empty_dir).isEmpty()


def test_breaks_ties_by_ascending_city_id_and_segment(spark):
    schema = "city_id bigint, vehicle_id string, total_cost double, maintenance double"
    monthly_costs_df = make_df(
        spark,
        schema,
        [(city_id, str(city_id), 5.0, 1.0) for city_id in range(30, 0, -1)],
    )
    ranks = collect_sorted_rows(
        costs.top_cost_cities(monthly_costs_df), "city_id", "cost_rank"
    )
    assert ranks == [(city_id, city_id) for city_id in range(1, 21)]

    schema = (
        "segment string, city_id bigint, avg_est_profit double, profit_margin double"
    )
    tied_df = make_df(
        spark, schema, [("C", 9, 1.0, 0.1), ("B", 10, 1.0, 0.2), ("A", 1, None, None)]
    )
    assert collect_rows(reports.profit_extremes(tied_df, tied_df)) == [
        ("B", 1, 0.2, "B", 1, 9, 1, 9, 1)
    ]


def test_extreme_amounts_propagate_to_results(spark, tmp_path):
    outliers = [
        make_invoice(1, "2022-06-01", 1e20, city_id=1),
        make_invoice(2, "2021-02-01", -1e17, city_id=1),
    ]
    data_dir = write_landed_tables(
        tmp_path, maintenance_invoices=INVOICES + outliers, rental_listings=LISTINGS
    )
    expected = {
        fleet.monthly_maintenance: ("1", "2022-06", 3, 1e20),
        fleet.city_factor: (1, "2021-02", 1, -1e17, 1350, 1.125),
        loading.incremental_cost_merge: ("1", "2022-06", 270.83, 150, 1e20, 180),
        activity.rfm_features: ("1", 2, 1e20, 5e19, 1e20, 1e20 / 2**0.5, 0, 2, 1),
        activity.rfm_by_churn: (0, 1, 0.25, 0, 2, 1e20),
    }
    other_queries = [
        profit.profitability_review,
        profit.scenario_sensitivity,
        activity.tier_migration,
    ]
    actual = run_queries(
        spark, data_dir, [*expected, *other_queries, activity.asset_features]
    )
    assert all(actual.values())
    for query, row in expected.items():
        assert approx_rows([row])[0] in actual[query]
    assert ("3", 1, 30, 30, 30, 0, 0, 1, 1) in actual[activity.rfm_features]
