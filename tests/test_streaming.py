"""The bucketed state of the streaming index, and scores of new launches, on made-up reviews."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from earlysignal.operators.curation import gated_profile, product_index
from earlysignal.operators.model_table import numeric_block
from earlysignal.sources.schemas import REVIEW_SCHEMA
from earlysignal.streaming import index as S

DAY = 86_400_000


@pytest.fixture(scope="module")
def reviews(spark):
    """80 families with 2 to 20 reviews over 90 days each, launched over 400 days."""
    rng = np.random.default_rng(11)
    rows = []
    for k in range(80):
        launch = int(rng.integers(0, 400)) * DAY
        for t in rng.integers(0, 90 * DAY, rng.integers(2, 20)):
            rows.append((float(rng.integers(1, 6)), None, None, None, f"v{k}", f"f{k}", "u", launch + int(t), int(rng.integers(0, 3)), True))
    return spark.createDataFrame(rows, REVIEW_SCHEMA).cache()


def written(state, table):
    return {b: sorted(x for x in os.listdir(f"{state}/{table}/{b}") if x.startswith("bucket=")) for b in os.listdir(f"{state}/{table}") if b.startswith("batch=")}


def test_a_batch_rewrites_only_its_buckets(spark, reviews, tmp_path):
    state = str(tmp_path)
    part = F.pmod(F.xxhash64("timestamp"), F.lit(2))
    S.update_state(reviews.filter(part == 0), 0, state)
    S.update_state(reviews.filter(part == 1), 1, state)
    # A late review moves one launch earlier; its batch is replayed, as after a stop between writing and commit.
    late = reviews.filter("parent_asin = 'f3'").limit(1).withColumn("timestamp", F.lit(-5 * DAY))
    for _ in range(2):
        S.update_state(late, 2, state)
    S.update_state(late.limit(0), 3, state)
    for table in ("days", "families"):
        assert len(written(state, table)["batch=2"]) == 1 and "batch=3" not in written(state, table)
    found, expected = S.current_index(spark, state), product_index(reviews.unionByName(late))
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
