"""Pairs of reviewers who meet again and again: a sign of coordinated reviews.

Two reviewers meet on a family if they review it within days of each other. In a family with
much traffic nearly everyone meets everyone, so its pairs must not be listed. They need not be:
a pair that meets on two families also meets on one that is not the busiest family of either.
Candidates therefore come from an interval join that leaves out each reviewer's busiest family;
only for these candidates are the busiest families of the two looked up. No pair is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.functions.time import MS_PER_DAY, floor_div
from earlysignal.session import evaluated

#: A family with at least this fraction of all reviews counts as busy; there are at most 10,000 of them.
BUSY_SHARE = 1 / 10_000


def _busy_families(reviews: DataFrame, key: str) -> DataFrame:
    sizes = reviews.groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    total = reviews.agg(F.count(F.lit(1)).alias("total"))
    return sizes.join(F.broadcast(total)).filter(F.col("size") >= F.col("total") * BUSY_SHARE).drop("total")


def _visits(reviews: DataFrame, key: str) -> DataFrame:
    """The distinct reviews of people with two families or more; ``person`` holds their id, number of families and busiest family."""
    rows = reviews.select("user_id", key, "timestamp", "rating").dropna(subset=["user_id", key, "timestamp"])
    sized = rows.select("user_id", key).distinct().join(F.broadcast(_busy_families(reviews, key)), key, "left")
    people = sized.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("families"),
        # Any order of the families would do, as long as it is the same for all reviewers.
        F.max(F.struct(F.coalesce("size", F.lit(0)).alias("size"), key))[key].alias("busiest"),
    ).filter("families >= 2")
    return rows.distinct().join(people, "user_id").select(F.struct("user_id", "families", "busiest").alias("person"), key, "timestamp", "rating")


def _meetings_outside_busiest(visits: DataFrame, key: str, within_ms: int) -> DataFrame:
    """Pairs of visits to a family that is not the busiest of either person; ``a`` has the smaller id."""
    cell = floor_div("timestamp", within_ms)
    rows = visits.filter(F.col(key) != F.col("person.busiest"))
    first = rows.select(key, F.explode(F.array(cell, cell + 1)).alias("cell"), F.struct("timestamp", "person", "rating").alias("x"))
    second = rows.select(key, cell.alias("cell"), F.struct("timestamp", "person", "rating").alias("y"))
    met = first.join(second, [key, "cell"]).filter(
        (F.col("x.person.user_id") != F.col("y.person.user_id"))
        & (F.struct("x.timestamp", "x.person.user_id") < F.struct("y.timestamp", "y.person.user_id"))
        & (F.col("y.timestamp") - F.col("x.timestamp") <= within_ms)
    )
    return met.select(F.least("x.person", "y.person").alias("a"), F.greatest("x.person", "y.person").alias("b"), key,
                      (F.col("x.rating") == F.col("y.rating")).alias("agree"))


def _meetings_on_busiest(pairs: DataFrame, visits: DataFrame, key: str, within_ms: int) -> DataFrame:
    """Pairs of visits by the two people of a pair to the busiest family of one of them."""
    places = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a.busiest", "b.busiest"))).alias(key))

    def of(side: str) -> DataFrame:
        return visits.select(F.col("person.user_id").alias(f"{side}_id"), key, F.struct("timestamp", "rating").alias(f"{side}_visit"))

    both = places.withColumns({"a_id": F.col("a.user_id"), "b_id": F.col("b.user_id")}).join(of("a"), ["a_id", key]).join(of("b"), ["b_id", key])
    return both.filter(F.abs(F.col("a_visit.timestamp") - F.col("b_visit.timestamp")) <= within_ms).select(
        "a", "b", key, (F.col("a_visit.rating") == F.col("b_visit.rating")).alias("agree"))


def _per_pair(meetings: DataFrame, key: str) -> DataFrame:
    by_family = meetings.groupBy("a", "b", key).agg(F.coalesce(F.max("agree"), F.lit(False)).alias("agree"))
    return by_family.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"), F.count_if("agree").alias("agreeing"))


def coordinated_reviewers(reviews: DataFrame, within_days: int = 7, key: str = "parent_asin") -> DataFrame:
    """One row per pair of reviewers who meet on two families or more.

    ``agreeing_families`` counts the families where they meet with equal ratings, ``families_a`` and
    ``families_b`` all families of each. Repeated rows change nothing; rows without a reviewer, family
    or time take no part.
    """
    within_ms = within_days * MS_PER_DAY
    visits = evaluated(_visits(reviews, key))
    candidates = evaluated(_per_pair(_meetings_outside_busiest(visits, key, within_ms), key))
    rest = _per_pair(_meetings_on_busiest(candidates, visits, key, within_ms), key)
    found = candidates.unionByName(rest).groupBy("a", "b").agg(F.sum("common").alias("common_families"), F.sum("agreeing").alias("agreeing_families"))
    return found.filter("common_families >= 2").select(
        F.col("a.user_id").alias("reviewer_a"), F.col("b.user_id").alias("reviewer_b"), "common_families", "agreeing_families",
        F.col("a.families").alias("families_a"), F.col("b.families").alias("families_b"),
    )
