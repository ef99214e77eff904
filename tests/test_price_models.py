"""Tests for the price model against the closed-form ridge solution."""

import math

import numpy as np
import pytest

from fleetwright import schemas
from fleetwright.models import pricing
from fleetwright.models.linear import LinearModel
from fleetwright.operators.listings import plausible_listings
from fleetwright.queries import prices, prices_sql, streams
from fleetwright.schemas import FLAGS, PRICE
from tests import by_hand
from tests.by_hand import to_pandas
from tests.support import make_df, make_listing, collect_rows, run_sql

NUMERIC_FEATURES = ["engine_power", "log_mileage", *FLAGS]


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def cleaned(spark, tables):
    pdf = to_pandas(run_sql(prices_sql.CLEAN_LISTINGS, tables))
    return pdf.merge(to_pandas(prices.holdout_split(spark, tables))).set_index(
        "listing_id"
    )


@pytest.fixture(scope="module")
def updates(tables):
    pdf = to_pandas(
        run_sql("SELECT DISTINCT * FROM listing_updates WHERE NOT withdrawn", tables)
    )
    pdf = pdf.replace([np.inf, -np.inf], np.nan).query(
        "mileage >= 0 and engine_power > 0"
    )
    flags = {flag: pdf[flag].eq(True).astype(int) for flag in FLAGS}
    return pdf.assign(log_mileage=np.log1p(pdf.mileage), **flags).set_index("update_id")


def fit_reference_ridge(train, alpha=1.0):
    return by_hand.fit_ridge(
        by_hand.encode(train, train, NUMERIC_FEATURES, pricing.CATEGORICAL_FEATURES),
        train[PRICE],
        alpha,
    )


def predict(train, pdf):
    return by_hand.encode(
        train, pdf, NUMERIC_FEATURES, pricing.CATEGORICAL_FEATURES
    ) @ fit_reference_ridge(train)


def held_out_predictions(cleaned):
    train = cleaned.query("split == 'train'")
    test = cleaned.query("split == 'test'")
    medians = train.groupby("car_type")[PRICE].median()
    baseline = test.car_type.map(medians).fillna(train[PRICE].median())
    return test.assign(Baseline=baseline, Ridge=predict(train, test)).sort_index()


def test_holdout_predictions_use_models_fitted_on_training_set(spark, tables, cleaned):
    expected = held_out_predictions(cleaned)
    predictions_df = prices.price_model_training(spark, tables)
    result = to_pandas(predictions_df).set_index("listing_id").sort_index()
    assert len(result) == math.ceil(len(cleaned) / 5)
    assert list(result.index) == list(expected.index)
    for suffix, model in (("baseline", "Baseline"), ("model", "Ridge")):
        np.testing.assert_allclose(
            result[f"y_pred_{suffix}"], expected[model], atol=1e-7
        )
        np.testing.assert_allclose(
            result[f"error_{suffix}"], expected[PRICE] - expected[model], atol=1e-7
        )


def test_model_comparison_metrics_match_holdout_predictions(spark, tables, cleaned):
    test = held_out_predictions(cleaned)
    result = to_pandas(prices.price_model_comparison(spark, tables)).set_index("model")
    for model in ("Baseline", "Ridge"):
        error = test[PRICE] - test[model]
        row = result.loc[model]
        assert row.test_listings == len(test)
        assert row.mape_pct == pytest.approx(
            100 * (error / test[PRICE]).abs().mean(), abs=0.0051
        )
        assert row.rmse == pytest.approx(np.sqrt((error**2).mean()), abs=0.0051)
        assert row.mae == pytest.approx(error.abs().mean(), abs=0.0051)
        assert row.r2 == pytest.approx(
            1 - (error**2).mean() / test[PRICE].var(ddof=0), abs=0.00051
        )
        assert row.mape_drop == pytest.approx(
            result.mape_pct["Baseline"] - row.mape_pct
        )
        assert row.mape_drop_pct == pytest.approx(
            100 * row.mape_drop / result.mape_pct["Baseline"]
        )


def test_coefficients_match_closed_form_and_are_ranked_by_magnitude(
    spark, tables, cleaned
):
    expected = fit_reference_ridge(cleaned.query("split == 'train'")).drop("intercept")
    result = to_pandas(prices.ridge_coefficients(spark, tables))
    assert dict(zip(result.feature, result.coef)) == pytest.approx(
        dict(expected), abs=1e-7
    )
    assert list(result.abs_coef) == sorted(result.coef.abs(), reverse=True)
    assert list(result.coef_rank) == list(range(1, len(expected) + 1))


def test_reference_range_spans_10th_to_90th_residual_percentile(spark, tables, cleaned):
    result = to_pandas(prices.price_reference_range(spark, tables)).set_index(
        "listing_id"
    )
    assert len(result) == len(cleaned)
    result = result.loc[cleaned.index]
    predicted = predict(cleaned, cleaned)
    low, high = np.quantile(cleaned[PRICE] - predicted, [0.1, 0.9])
    np.testing.assert_allclose(
        result[["reference_price", "low_price", "high_price"]],
        np.c_[predicted, predicted + low, predicted + high],
    )
    out_of_range = [result[PRICE] < result.low_price, result[PRICE] > result.high_price]
    assert list(result.verdict) == list(
        np.select(out_of_range, ["below", "above"], "within")
    )


def test_error_monitor_reports_monthly_metrics_for_listing_updates(
    spark, tables, cleaned, updates
):
    priced = updates[updates[PRICE].between(0, 500, inclusive="neither")]
    priced = priced.assign(error=priced[PRICE] - predict(cleaned, priced))
    result = {
        month: row
        for month, *row in collect_rows(prices.price_error_monitor(spark, tables))
    }
    for month, group in priced.groupby(priced.updated_at.dt.strftime("%Y-%m")):
        metrics = [
            100 * (group.error / group[PRICE]).abs().mean(),
            np.sqrt((group.error**2).mean()),
        ]
        expected = [
            len(group),
            *metrics,
            group.error.mean(),
            *group.error.quantile([0.1, 0.5, 0.9]),
        ]
        assert result.pop(month) == pytest.approx(expected, abs=1e-7)
    assert not result


def test_streamed_updates_are_scored_exactly_once(spark, tables, cleaned, updates):
    result = to_pandas(streams.stream_price_scoring(spark, tables)).set_index(
        "update_id"
    )
    assert sorted(result.index) == sorted(updates.index)
    expected = np.c_[updates.listing_id, updates[PRICE], predict(cleaned, updates)]
    np.testing.assert_allclose(result.loc[updates.index], expected, atol=1e-7)


def test_alpha_sets_regularization_and_saved_model_round_trips(spark, folder):
    records = [
        make_listing(n, 40.0 + n * n, engine_power=50.0 + n, fuel="ab"[n % 2])
        for n in range(15)
    ]
    df = plausible_listings(make_df(spark, schemas.LISTINGS, records))
    model = pricing.fit_price_model(df, alpha=25.0)
    assert [*model.coefficients, model.intercept] == pytest.approx(
        list(fit_reference_ridge(to_pandas(df), 25.0)), abs=1e-8
    )
    model.save(spark, f"{folder}/model.json")
    assert LinearModel.load(spark, f"{folder}/model.json") == model


@pytest.mark.parametrize(
    "count, expected", [(0, []), (1, [(None, None)]), (6, [(89.9, 89.9)] * 2)]
)
def test_training_handles_too_few_or_identical_listings(spark, count, expected):
    df = make_df(spark, schemas.LISTINGS, [make_listing(n, 89.9) for n in range(count)])
    _, predictions_df = pricing.train_and_predict(pricing.split_listings(df))
    assert collect_rows(predictions_df, "y_pred_baseline", "y_pred_model") == expected


def test_fit_converges_with_25_000_categories(spark):
    records = [
        make_listing(n, 50.0 + n % 97, car_type=f"type {n // 2}") for n in range(50_000)
    ]
    df = plausible_listings(make_df(spark, schemas.LISTINGS, records))
    fitted = to_pandas(pricing.fit_price_model(df).with_value(df, "fitted"))
    # With two listings per car type and all other features constant, ridge scales each premium by 2/3.
    premium = fitted.groupby("car_type")[PRICE].transform("mean") - fitted[PRICE].mean()
    np.testing.assert_allclose(
        fitted.fitted, fitted[PRICE].mean() + premium * 2 / 3, atol=1e-5
    )


def test_one_hot_encodes_25_000_categories(spark):
    records = [make_listing(n, 50.0, car_type=f"type {n:05}") for n in range(25_000)]
    train_df = plausible_listings(make_df(spark, schemas.LISTINGS, records))
    update_records = [
        {**records[24_000], "update_id": 1},
        make_listing(0, 50.0, update_id=2),
    ]
    updates_df = plausible_listings(
        make_df(spark, schemas.LISTING_UPDATES, update_records)
    )
    encoded = dict(
        collect_rows(
            pricing.encode_updates(train_df, updates_df), "update_id", "car_type_onehot"
        )
    )
    assert encoded == {1: [0] * 24_000 + [1] + [0] * 999, 2: [0] * 25_000}
