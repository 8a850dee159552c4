"""Reviewer pairs, audience counts and streamed bursts, on made-up reviews and against exact results."""

import datetime as dt
import itertools
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from earlysignal.operators import audience
from earlysignal.operators.reviewer_pairs import coordinated_reviewers
from earlysignal.plans.oracle_sql import AUDIENCE_REACH_EXACT_SQL
from earlysignal.plans.reports import audience_reach
from earlysignal.sources.schemas import REVIEW_SCHEMA
from earlysignal.streaming import bursts as B

DAY = 86_400_000


def table(spark, rows):
    """Reviews of (user, family, time, rating, verified)."""
    return spark.createDataFrame([(r, None, None, None, f"v-{f}", f, u, t, 0, v) for u, f, t, r, v in rows], REVIEW_SCHEMA)


def pairs_by_brute_force(rows):
    visits = {(u, f, t, r) for u, f, t, r, _ in rows}
    met, families = {}, {}
    for u, f, _, _ in visits:
        families.setdefault(u, set()).add(f)
    for (u, f, t, r), (w, g, s, q) in itertools.product(visits, visits):
        if u < w and f == g and abs(t - s) <= 7 * DAY:
            pair = met.setdefault((u, w), {})
            pair[f] = pair.get(f, False) or r == q
    return sorted((u, w, len(m), sum(m.values()), len(families[u]), len(families[w])) for (u, w), m in met.items() if len(m) >= 2)


def test_reviewer_pairs_equal_brute_force_with_busy_families(spark):
    rng = np.random.default_rng(3)
    # Families f0 and f1 hold half of the reviews, so many pairs meet on these two alone.
    family = lambda: f"f{rng.choice(12, p=[0.3, 0.2] + [0.05] * 10)}"
    rows = [(f"u{rng.integers(60)}", family(), int(rng.integers(0, 60 * DAY)), float(rng.integers(1, 6)), True) for _ in range(400)]
    found = sorted(map(tuple, coordinated_reviewers(table(spark, rows + rows[:50])).collect()))
    assert found == pairs_by_brute_force(rows) and len(found) > 100


def test_reviewers_exactly_a_week_apart_meet(spark):
    rows = [("a", "x", 0, 5.0, True), ("b", "x", 7 * DAY, 5.0, True), ("a", "y", 9 * DAY, 1.0, None), ("b", "y", 2 * DAY, 2.0, True),
            ("c", "x", 7 * DAY + 1, 5.0, True), ("c", "y", 9 * DAY, 1.0, True)]
    found = sorted(map(tuple, coordinated_reviewers(table(spark, rows)).collect()))
    assert found == [("a", "b", 2, 1, 2, 2), ("b", "c", 2, 1, 2, 2)]
    assert coordinated_reviewers(table(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_is_within_its_bound(spark, sf001, folder):
    path = os.path.join(os.path.dirname(sf001), folder)
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for t in ("reviews", "product_meta"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    expected = {r[:4]: r[4:] for r in con.execute(AUDIENCE_REACH_EXACT_SQL).fetchall()}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in audience_reach(spark, path).collect()}
    assert found.keys() == expected.keys()
    for group, (families, reviews, reviewers) in expected.items():
        assert found[group][:2] == (families, reviews)
        assert abs(found[group][2] - reviewers) <= max(1, 0.05 * reviewers)


def test_audience_summary_takes_deliveries_and_periods(spark, tmp_path):
    meta = spark.createDataFrame([("x", "s", None)], "parent_asin string, store string, main_category string")
    first = [("a", "x", 0, 5.0, True), ("b", "x", 400 * DAY, 5.0, True)]
    late = [("a", "x", 400 * DAY, 5.0, True), ("c", "y", 401 * DAY, 5.0, True)]
    audience.add_delivery(table(spark, first), str(tmp_path), "1")
    audience.add_delivery(table(spark, late), str(tmp_path), "2")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        audience.add_delivery(table(spark, late), str(tmp_path), "2")
    summary = audience.read_summary(spark, str(tmp_path))
    reach = audience.audience_reach(summary, meta, since=dt.date(1971, 1, 1)).filter("grouped_by in ('total', 'store+launch_year')")
    assert sorted(map(tuple, reach.collect()), key=str) == [
        ("store+launch_year", "s", None, 1970, 1, 2, 2), ("store+launch_year", None, None, 1971, 1, 1, 1), ("total", None, None, None, 2, 3, 3)]


def bursts_by_brute_force(rows):
    found = []
    for family in {f for _, f, *_ in rows}:
        run = []
        for row in [*sorted((t, u, r, bool(v)) for u, f, t, r, v in rows if f == family), (float("inf"), None, 0, False)]:
            if run and row[0] - run[-1][0] >= DAY:
                if len(run) >= 5:
                    times, users, stars, verified = zip(*run)
                    found.append((family, times[0], times[-1], len(run), len(set(users)), round(np.mean(stars), 9), round(np.mean(verified), 9)))
                run = []
            run.append(row)
    return sorted(found)


def current(spark, state):
    ms = [F.unix_millis(c).alias(c) for c in ("burst_start", "burst_end")]
    rows = B.current_bursts(spark, state).select("parent_asin", *ms, "reviews", "reviewers", F.round("avg_rating", 9), F.round("verified_rate", 9))
    return sorted(map(tuple, rows.collect()))


def test_late_reviews_lengthen_and_join_bursts(spark, tmp_path):
    state = str(tmp_path)
    hours = lambda *hs: [(f"u{h % 7}", "x", h * DAY // 24, 4.0, None if h % 2 else True) for h in hs]
    # 48 h and 72 h are a day or more from their neighbours until the last batch fills the gaps.
    batches = [hours(0, 1, 2, 3, 4, 48), hours(72, 73, 74, 75, 75), hours(-5), hours(24, 25, 60)]
    counts = []
    for k, rows in enumerate(batches):
        for _ in range(1 + k % 2):  # every second batch is repeated, as after a stop before its commit
            B.update_bursts(table(spark, rows), k, state)
        counts.append(len(current(spark, state)))
        assert current(spark, state) == bursts_by_brute_force(sum(batches[:k + 1], []))
    B.update_bursts(table(spark, []), len(batches), state)
    assert counts == [1, 2, 2, 1] and len(current(spark, state)) == 1


def test_bursts_do_not_depend_on_order_of_arrival(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(f"u{rng.integers(9)}", f"f{rng.integers(4)}", int(rng.integers(-40 * DAY, 40 * DAY)), float(rng.integers(1, 6)), True) for _ in range(400)]
    inbox, state = f"{tmp_path}/inbox", f"{tmp_path}/state"
    for part in (rows[:250], rows[250:]):
        table(spark, part).repartition(2).write.mode("append").parquet(inbox)
        B.run_burst_stream(spark, inbox, state)
    assert current(spark, state) == bursts_by_brute_force(rows)
