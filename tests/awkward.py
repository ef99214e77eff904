"""Small synthetic landed tables with many ties, nulls and edge-case values."""

import math
import random
from datetime import datetime, timedelta

from fleetwright.schemas import FLAGS, PRICE
from fleetwright.sources import landed

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines\r\n",
]
EDGE_CASE_TEXTS += ["Žé星🚗", "～"]
POOL_ACCOUNT = 999_999


def generate_edge_case_tables(seed=7):
    """Generate records for each landed table, keyed by table name."""
    rng = random.Random(seed)
    return {
        landed.INVOICES: _with_duplicates(
            rng, [_random_invoice(rng) for _ in range(900)]
        ),
        landed.LISTINGS: [{"listing_id": i, **_random_car(rng)} for i in range(240)],
        landed.LISTING_UPDATES: _with_duplicates(
            rng, [_random_listing_update(rng, i) for i in range(200)]
        ),
        landed.RENTALS: _with_duplicates(
            rng, [_random_rental(rng, i) for i in range(200)]
        ),
    }


def _with_duplicates(rng, records):
    records = records + rng.choices(records, k=len(records) // 10)
    rng.shuffle(records)
    return records


def _maybe_edge_case(rng, value, edge_cases, probability=0.15):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_invoice(rng):
    carid = _maybe_edge_case(
        rng, rng.randint(1, 110), [POOL_ACCOUNT] * 9 + [None, -4, 2**62 + 1], 0.4
    )
    month_start = datetime(rng.randint(2020, 2023), rng.randint(1, 12), 1)
    invoice_date = month_start + rng.choice(
        [timedelta(0), timedelta(seconds=-1), timedelta(days=14)]
    )
    # Flat rates one cent apart produce exact half-cent rounding ties in means and deviations.
    amount = rng.choice([89.9, 89.9, 89.91, rng.randint(1, 90_000) / 100])
    record = {
        "invoice_id": rng.randint(1, 60),
        "carid": carid,
        "brand": _maybe_edge_case(rng, "Plain", EDGE_CASE_TEXTS, 0.6),
        "model": rng.choice(EDGE_CASE_TEXTS),
        "segment": _maybe_edge_case(
            rng, rng.choice("ABCDEF"), [None, "", "c", " D", "M"], 0.3
        ),
        "fuel_type": rng.choice(["Diesel", "diesel", "Petrol ", "Unknown", "", None]),
        "model_year": _maybe_edge_case(rng, rng.randint(2005, 2023), [None]),
        "city_id": _maybe_edge_case(rng, rng.choice([1, 1, 1, *range(2, 10)]), [None]),
        "invoice_date": _maybe_edge_case(rng, invoice_date, [None], 0.05),
        "grand_total": _maybe_edge_case(
            rng,
            amount,
            [*NULL_AND_NON_FINITE_VALUES, 0.0, -1.0, -250.5, 0.005, 0.015, 8e4],
        ),
        "received_at": datetime(2022, 1, 1) + timedelta(days=rng.randint(0, 540)),
    }
    if carid is None:
        record["city_id"] = 77
    elif carid < 100 and carid % 9 == 0:
        record[("model_year", "city_id", "invoice_date", "segment")[carid % 4]] = None
    return record


def _random_car(rng):
    price = rng.choice([100.0, 120.0, 99.99, rng.randint(2_000, 30_000) / 100])
    car_types = ["estate", "sedan", "suv", "hatchback", "convertible"]
    return {
        "model_key": rng.choice(EDGE_CASE_TEXTS),
        "mileage": _maybe_edge_case(
            rng,
            rng.randint(0, 12) * 1e4,
            [*NULL_AND_NON_FINITE_VALUES, -1.0, -0.0, 1e15],
        ),
        "engine_power": _maybe_edge_case(
            rng, rng.randint(6, 20) * 10.0, [*NULL_AND_NON_FINITE_VALUES, 0.0], 0.1
        ),
        "fuel": rng.choice(["diesel", "Diesel", "petrol", "", "nan", None]),
        "paint_color": rng.choice(EDGE_CASE_TEXTS),
        "car_type": _maybe_edge_case(
            rng, rng.choice(car_types), ["SUV", "sedan ", *EDGE_CASE_TEXTS]
        ),
        **{flag: rng.choice([True, False, None]) for flag in FLAGS},
        "winter_tires": True,
        PRICE: _maybe_edge_case(
            rng, price, [*NULL_AND_NON_FINITE_VALUES, 0.0, -20.0, 500.0, 499.99, 3150.0]
        ),
    }


def _random_listing_update(rng, update_id):
    withdrawn = rng.random() < 0.25
    car = {
        **_random_car(rng),
        **({"car_type": "minibus", "fuel": "hydrogen"} if update_id % 9 == 0 else {}),
    }
    return {
        "update_id": update_id,
        "listing_id": _maybe_edge_case(rng, rng.randint(180, 280), [5], 0.33),
        "updated_at": datetime(2022, rng.randint(7, 10), 1),
        "withdrawn": withdrawn,
        **({} if withdrawn else car),
    }


def _random_rental(rng, index):
    base_id = 2**60
    previous_index = _maybe_edge_case(
        rng, index - 1, [None, None, 3, 3, index, index + 1, 5_000], 0.25
    )
    return {
        "rental_id": base_id + index,
        "car_id": rng.randint(1, 20),
        "checkin_type": rng.choice(["mobile", "connect", "", None]),
        "state": rng.choice(["ended", "ended", "canceled", "Ended", None]),
        "delay_at_checkout_in_minutes": _maybe_edge_case(
            rng, rng.randint(-90, 200) / 2, NULL_AND_NON_FINITE_VALUES
        ),
        "previous_ended_rental_id": (
            None if previous_index is None else base_id + previous_index
        ),
        "time_delta_with_previous_rental_in_minutes": _maybe_edge_case(
            rng, 30.0 * (index % 4), NULL_AND_NON_FINITE_VALUES
        ),
    }
