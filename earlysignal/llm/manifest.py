"""Merkle manifest of a dataset: a root over all rows, and for each row the proof that it belongs to it.

The rows of a group, in order, are the leaves of a tree in which every ``FANOUT`` neighbours have a parent. Blocks of
``FANOUT ** 2`` leaves build their part of the tree alone. Then blocks exchange roots as in a butterfly network: in each
round a block meets the up to ``FANOUT`` blocks that stand at the same place in the subtrees beside its own, and all of
them hash the common parent. After the last round every block knows its way to the top, and no second pass leads down
again. A further exchange joins the groups. Every meeting has at most ``FANOUT`` members, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlysignal.llm.sampling import stored

FANOUT = 16
BLOCK = FANOUT**2
_NO_STEPS = "array<struct<before:string,after:string>>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 in hex of the columns' values, each written as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each ``group`` by ``order``, and ``size``, the group's number of rows.

    Rows are dealt to ranges, so a large group is numbered by many tasks; only one count a range and group is shared.
    """
    ranged = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    ranged = stored(ranged.withColumn("_id", F.monotonically_increasing_id()), "leaves").withColumn("_part", F.shiftright("_id", 33))
    parts = ranged.groupBy("group", "_part").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("group").alias("_group"), F.col("_part").alias("_range"), (before - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("size"))
    joined = ranged.join(parts, F.col("group").eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_range")))
    return joined.select(*rows.columns, (F.col("_id") + F.col("_shift")).alias("place"), "size")


def _step(nodes: Column, at: Column) -> Column:
    """The siblings of the node at index ``at`` of ``nodes``, its whole run."""
    return F.struct(F.array_join(F.slice(nodes, 1, at), "").alias("before"), F.array_join(F.slice(nodes, at + 2, FANOUT), "").alias("after"))


def _exchange(blocks: DataFrame, largest: int) -> DataFrame:
    """Leads every block's ``node`` to the root of its group and appends the siblings on the way to ``proof``.

    ``blocks`` has ``group``, ``block`` (from 0), ``blocks`` (the group's number of them), ``node`` and ``proof``; ``largest`` is the highest ``blocks``.
    """
    width = 1
    while width < largest:
        below, span = F.lit(width).cast("long"), F.lit(width * FANOUT).cast("long")
        block, count = F.col("block"), F.col("blocks")
        # The last subtree may have fewer blocks than its neighbours; each of them then attends several meetings.
        last = F.floor((count - 1) / below) * below
        members = F.when(block >= last, count - last).otherwise(below)
        seats = F.when((block >= last) & (block % span >= below), F.sequence(block % below, below - 1, members)).otherwise(F.array(block % below))
        seated = blocks.withColumn("seat", F.explode(seats))
        meeting = Window.partitionBy("group", F.floor(block / span), "seat").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        met = seated.withColumn("nodes", F.collect_list("node").over(meeting)).filter(F.col("seat") == block % below)
        at = F.floor(block % span / below).cast("int")
        grows = count > below
        blocks = met.select(
            "group", "block", "blocks",
            F.when(grows, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("proof", F.array(_step(F.col("nodes"), at)))).otherwise(F.col("proof")).alias("proof"),
        )
        width *= FANOUT
    return blocks


def merkle_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Returns ``rows`` with ``subroot`` (of the row's group), ``root`` (of all groups) and ``proof`` (siblings up to the root).

    Leaves ascend by ``order`` in each group, then by digest; groups ascend bytewise, null first. Levels are added while
    several nodes remain, so a lone leaf is its group's root. Rows repeated whole are leaves of their own, and null
    is a value like others in ``group`` and ``order``; ``leaf`` must not be null. An empty table gives an empty result.
    Other columns pass through, but for older ones named like the three new ones.
    """
    carried = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = stored(rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("leaf"), F.struct(*carried).alias("row")), "digests")
    leaves = _numbered(leaves, ["order", "leaf"])
    by_block = leaves.groupBy("group", F.floor(F.col("place") / BLOCK).alias("block"), "size").agg(F.array_sort(F.collect_list(F.struct("place", "leaf", "row")), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("members"))
    low = F.col("members")["leaf"]
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(low) - 1) / FANOUT).cast("int")), lambda i: F.sha2(F.array_join(F.slice(low, i * FANOUT + 1, FANOUT), ""), 256))
    by_block = by_block.withColumn("parents", F.when(F.col("size") > 1, runs).otherwise(low))
    top = F.when(F.col("size") > FANOUT, F.sha2(F.array_join("parents", ""), 256)).otherwise(F.col("parents")[0])
    by_block = stored(by_block.withColumn("node", top), "blocks")

    start = F.array().cast(_NO_STEPS).alias("proof")
    blocks = by_block.select("group", "block", F.ceil(F.col("size") / BLOCK).alias("blocks"), "node", start)
    largest = blocks.agg(F.max("blocks")).first()[0] or 0
    blocks = stored(_exchange(blocks, largest), "subroots")

    groups = blocks.filter("block = 0").select(F.lit(0).alias("group"), F.col("group").alias("name"), "node")
    groups = _numbered(groups, ["name"])
    names = stored(groups.select("name", F.col("place").alias("block")), "groups")
    tops = groups.select("group", F.col("place").alias("block"), F.col("size").alias("blocks"), "node", start)
    tops = _exchange(tops, names.count()).select("block", F.col("node").alias("root"), F.col("proof").alias("upper")).join(names, "block").drop("block")

    ways = blocks.join(tops, F.col("group").eqNullSafe(F.col("name"))).select(F.col("group").alias("_group"), F.col("block").alias("_block"), F.col("node").alias("subroot"), "root", F.concat("proof", "upper").alias("way"))
    met = by_block.join(ways, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block")))

    def proof(i: Column) -> Column:
        run = F.floor(i / FANOUT).cast("int")
        first = _step(F.slice(low, run * FANOUT + 1, FANOUT), i % FANOUT)
        second = _step(F.col("parents"), run)
        local = F.when(F.col("size") > FANOUT, F.array(first, second)).when(F.col("size") > 1, F.array(first)).otherwise(F.array().cast(_NO_STEPS))
        return F.concat(local, F.col("way"))

    proven = F.transform("members", lambda m, i: F.struct(m["row"].alias("row"), proof(i).alias("proof")))
    return met.select("subroot", "root", F.inline(proven)).select("row.*", "subroot", "root", "proof")
