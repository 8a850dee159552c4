"""Exact top-k search by inner product over integer vectors.

Vectors are split into bands by falling length, and queries into groups; each
pair of a band and a group is one unit of work. A band that equal lengths make too
large, as copies of one vector do, is dealt out into several. The longest band gives
every query a first threshold. A further band is searched for a query only if the
product of its longest vector's and the query's lengths can reach that threshold.
Inside a unit, vectors pass in blocks by falling length. An orthogonal rotation
from a singular value decomposition puts most of a product into the first
coordinates; a partial sum plus the Cauchy-Schwarz bound of the rest excludes
vectors, and the others get their exact product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlysignal.llm.sampling import bounded_sample, stored

BAND_ROWS, GROUP_ROWS, BLOCK_ROWS = 200_000, 20_000, 2048
#: Vectors that the rotation is computed from; it affects speed, not results.
ROTATION_ROWS = 4000
#: Below every product.
NO_FLOOR = -(2**63)


def scaled(embedding: Column, scale: int = 1024) -> Column:
    """Every component x as floor(scale * x); null if the vector is null or has a null, NaN or infinite component."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def rotation(sample: np.ndarray) -> np.ndarray:
    """Orthogonal matrix whose first columns hold most of the vectors' squared length."""
    sample = sample.astype(float)
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1] if len(sample) else np.eye(sample.shape[1])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers; shorter vectors are filled with zeros."""
    rows = column.combine_chunks()
    out = np.zeros((len(rows), width), np.int64)
    sizes = np.diff(rows.offsets.to_numpy())
    flat = rows.flatten().to_numpy()
    out[np.repeat(np.arange(len(rows)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def best_products(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best other vectors, ties to the smaller id, as ``(query id, ids, products)``.

    All numbers are 64-bit integers. ``floors`` are products below which a vector is of no use to a query.
    Floating-point products choose the vectors; where they can be inexact, integers give the result.
    """
    length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=float))
    order = np.argsort(-length, kind="stable")
    ids, vectors, length = ids[order], vectors[order], length[order]
    rounded_q = queries.astype(float)
    own = np.sqrt((rounded_q**2).sum(axis=1))
    head = max(1, vectors.shape[1] // 4)
    turned_q, floors = rounded_q @ turn, floors.copy()
    rest_q = np.sqrt((turned_q[:, head:] ** 2).sum(axis=1))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)
    for a in range(0, len(ids), BLOCK_ROWS):
        part = slice(a, a + BLOCK_ROWS)
        open_q = np.flatnonzero(own * length[a] * (1 + 1e-9) >= floors)
        if not len(open_q):
            break
        rounded = vectors[part].astype(float)
        turned = rounded @ turn
        rest = np.sqrt((turned[:, head:] ** 2).sum(axis=1))
        slack = 1e-9 * own[open_q, None] * length[a] + 1e-6
        possible = turned_q[open_q, :head] @ turned[:, :head].T + np.outer(rest_q[open_q], rest) + slack >= floors[open_q, None]
        columns = np.flatnonzero(possible.any(axis=0))
        if not len(columns):
            continue
        products = rounded_q[open_q] @ rounded[columns].T
        useful = possible[:, columns] & (products + slack >= floors[open_q, None]) & (ids[part][columns] != query_ids[open_q, None])
        for row in np.flatnonzero(useful.any(axis=1)):
            q, at = open_q[row], np.flatnonzero(useful[row])
            names = np.append(found[q][0], ids[part][columns[at]])
            exact = products[row, at].astype(np.int64) if own[q] * length[a] < 2**52 else vectors[part][columns[at]] @ queries[q]
            values = np.append(found[q][1], exact)
            best = np.lexsort((names, -values))[:k]
            found[q] = names[best], values[best]
            if len(best) == k:
                floors[q] = max(floors[q], found[q][1][-1])
    return [(int(q), *f) for q, f in zip(query_ids, found)]


def exact_top_k(vectors: DataFrame, is_query: Column, key: str = "vec_id", embedding: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors of highest inner product for each row that ``is_query`` marks.

    Products are of components scaled to integers and exact; they must fit into 64 bits. Returns ``(query_id, rank, key, score)``; ties go to the smaller
    key, and a query is not its own result. Rows with a null key or an unusable vector
    take no part; a shorter vector counts as filled up with zeros. Keys must be unique.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), scaled(F.col(embedding), scale).alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter("id is not null and x is not null").withColumn("length", F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    rows = stored(rows, "vectors")
    total, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.greatest(F.max(F.size("x")), F.lit(1))).first()
    turn = rotation(_matrix(bounded_sample(rows, "id", ROTATION_ROWS).select("x").toArrow().column("x"), width))
    bands = max(math.ceil(total / BAND_ROWS), min(vectors.sparkSession.sparkContext.defaultParallelism, total // (2 * BLOCK_ROWS)), 1)
    groups = max(1, math.ceil(asking / GROUP_ROWS))
    cuts = sorted(set(rows.approxQuantile("length", [b / bands for b in range(1, bands)], 0.01 / bands))) if bands > 1 else []
    by_length = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut > F.col("length")))
    sizes = {r["band"]: r["count"] for r in rows.groupBy(by_length.alias("band")).count().collect()}
    parts = [math.ceil(sizes.get(b, 0) * bands / (1.5 * total)) for b in range(len(cuts) + 1)] if total else [1]
    dealt = F.array(*[F.struct(F.lit(sum(parts[:b])).alias("first"), F.lit(max(1, n)).alias("parts")) for b, n in enumerate(parts)])[by_length]
    banded = rows.withColumn("band", (dealt["first"] + F.pmod(F.xxhash64("id", F.lit("band")), dealt["parts"])).cast("int"))
    longest = {r["band"]: r["most"] for r in banded.groupBy("band").agg(F.max("length").alias("most")).collect()}
    queries = rows.filter("asks").select("id", "x", "length", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
    spread = banded.select("id", "x", "band", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        results = []
        if asked.num_rows and given.num_rows:
            numbers = [asked.column("id").to_numpy(), _matrix(asked.column("x"), width), asked.column("floor").to_numpy(), given.column("id").to_numpy(), _matrix(given.column("x"), width)]
            results = [r for r in best_products(*numbers, turn, k) if len(r[1])]
        sizes = [len(r[1]) for r in results]
        none = np.zeros(0, np.int64)
        columns = [np.repeat(np.array([r[0] for r in results], np.int64), sizes), *(np.concatenate([none, *(r[i] for r in results)]) for i in (1, 2))]
        return pa.table([pa.array(c) for c in columns], ["query_id", "id", "score"])

    def met(asked: DataFrame, given: DataFrame) -> DataFrame:
        # Both sides come from one table; new column identities keep Spark from taking one for the other.
        asked, given = (side.select(*[F.col(c).alias(c) for c in side.columns]) for side in (asked, given))
        return asked.groupBy("group", "band").cogroup(given.groupBy("group", "band")).applyInArrow(search, "query_id long, id long, score long")

    first = min(longest, default=0)
    start = stored(met(queries.withColumns({"band": F.lit(first), "floor": F.lit(NO_FLOOR)}), spread.filter(F.col("band") == first)), "products")
    if len(longest) > 1:
        floors = start.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).select(F.col("query_id").alias("id"), F.when(F.col("n") >= k, F.col("least")).alias("least"))
        others = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(m).alias("most")) for b, m in longest.items() if b != first])
        further = (
            queries.join(floors, "id", "left")
            .withColumn("floor", F.coalesce("least", F.lit(NO_FLOOR)))
            .withColumn("other", F.explode(others))
            .filter(F.col("length") * F.col("other.most") * (1 + 1e-9) >= F.col("floor"))
            .select("id", "x", "floor", "group", "other.band")
        )
        start = start.union(met(further, spread.filter(F.col("band") != first)))
    ranked = start.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
