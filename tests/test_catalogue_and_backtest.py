"""Catalogue levels on later data, and what a backtest may know, on made-up rows."""

import datetime as dt

import numpy as np
import pytest
from earlysignal.operators.health import product_health

META = "parent_asin string, main_category string, store string, average_rating double, rating_number long"


@pytest.fixture(scope="module")
def families(spark):
    """150 families launched over three years; their one feature tells the outcome."""
    rng = np.random.default_rng(4)
    rows = []
    for k in range(150):
        day = (dt.date(2018, 1, 1) - dt.date(1970, 1, 1)).days + 7 * k
        good = int(rng.random() < 0.4)
        rows.append((f"f{k}", good, good + rng.normal(0, 0.4), day, 2018 + 7 * k // 365, None if k % 3 else 9.5, k % 3 == 0, f"s{k % 40}", "unknown", 1, 2))
    return spark.createDataFrame(rows, "parent_asin string, success_label int, x double, launch_day long, launch_year int, price double, price_available boolean, store string, brand string, feature_count int, description_length int").cache()


def test_health_windows_are_calendar_days(spark):
    day = 86_400_000
    rows = [("p", 5.0, 0), ("p", 1.0, 27 * day + 5), ("p", 2.0, 28 * day), ("p", 3.0, 56 * day)]
    reviews = spark.createDataFrame([(*r, 0, True) for r in rows], "parent_asin string, rating double, timestamp long, helpful_vote long, verified_purchase boolean")
    found = [tuple(r)[2:] for r in product_health(reviews).orderBy("day").collect()]
    assert found == [(1, 5.0, 0.0, 0, None, None), (2, 3.0, 0.5, 0, None, None), (2, 1.5, 1.0, 1, 5.0, -3.5), (1, 3.0, 0.0, 2, 1.5, 1.5)]
