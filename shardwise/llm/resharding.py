"""Rebalancing a sharded corpus by minimum-cost flow.

The corpus lies in shard folders of uneven size.  From the shards' present bytes
and wanted capacities, a flow moves the fewest bytes between shards; whole
blocks of documents realise it, and only shards that give something away are rewritten.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardwise.llm.storage import Scratch
from shardwise.session import read_table

SHARDS = 16
# Documents of a shard are dealt by hash into this many blocks, the units that move.
BLOCKS = 1024


def cheapest_flow(sizes: list[int], capacities: list[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes to send from each old shard to each new one, at the least total cost.

    By default a byte that stays costs nothing and a byte that moves costs one.
    Augments along shortest paths of the residual graph until all is placed.
    """
    old, new = len(sizes), len(capacities)
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards cannot hold the old ones")
    if cost is None:
        cost = 1 - np.eye(old, new, dtype=np.int64)
    flow = np.zeros((old, new), np.int64)
    supply, room = np.array(sizes, np.int64), np.array(capacities, np.int64)
    while supply.any():
        to_old = np.where(supply > 0, 0.0, np.inf)
        to_new, from_old, from_new = np.full(new, np.inf), np.full(new, -1), np.full(old, -1)
        for _ in range(old + new):
            ahead = to_old[:, None] + cost
            best = ahead.argmin(axis=0)
            closer = ahead.min(axis=0) < to_new
            to_new[closer], from_old[closer] = ahead.min(axis=0)[closer], best[closer]
            back = np.where(flow > 0, to_new[None, :] - cost, np.inf)
            closer = back.min(axis=1) < to_old
            if not closer.any():
                break
            to_old[closer], from_new[closer] = back.min(axis=1)[closer], back.argmin(axis=1)[closer]
        end = int(np.where(room > 0, to_new, np.inf).argmin())
        path, j = [], end
        while True:
            i = int(from_old[j])
            path.append((i, j, 1))
            if from_new[i] < 0:
                break
            j = int(from_new[i])
            path.append((i, j, -1))
        amount = min([int(supply[i]), int(room[end]), *(int(flow[a, b]) for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a, b] += sign * amount
        supply[i] -= amount
        room[end] -= amount
    return flow


def plan_moves(blocks: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """New shard of each (shard, block) that moves, so that shards hold nearly equal bytes."""
    sizes = [0] * shards
    for (shard, _), size in blocks.items():
        sizes[shard] += size
    total = sum(sizes)
    capacities = [total // shards + (i < total % shards) for i in range(shards)]
    flow = cheapest_flow(sizes, capacities)
    by_shard = defaultdict(list)
    for (shard, block), size in blocks.items():
        by_shard[shard].append((size, block))
    moves = {}
    for shard, held in by_shard.items():
        wanted = {to: int(flow[shard, to]) for to in range(shards) if to != shard and flow[shard, to]}
        # Largest first where a block fits into what is due; then the rest, if that comes closer than leaving it.
        for share in (1.0, 0.5):
            for size, block in sorted(held, reverse=True):
                to = max(wanted, key=lambda t: (wanted[t], -t), default=None)
                if to is not None and (shard, block) not in moves and wanted[to] >= share * size:
                    moves[shard, block] = to
                    wanted[to] -= size
    return moves


def write_shards(documents: DataFrame, path: str, shard: Column) -> StructType:
    """Lay documents out in one folder per shard, with each text's size in bytes plus one and its checksum.

    Returns the schema to read them with, since no documents leave no files that could tell.
    """
    text = F.coalesce("text", F.lit(""))
    laid_out = (
        documents.withColumns({
            "size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text),
            "block": F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int"), "shard": shard,
        })
        .withColumn("origin", F.col("shard"))
    )
    laid_out.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return laid_out.schema


def rebalance(spark: SparkSession, path: str, new_path: str, schema: StructType, shards: int = SHARDS) -> DataFrame:
    """Even out the shards at ``path``; what must be rewritten goes to ``new_path``.

    Returns all documents in their new shards, read from the untouched folders
    of ``path`` and from ``new_path``, with ``slot``, a gapless number from 0
    within the shard.  Sizes differ by no more than a few blocks, or by the
    largest document where that is more.
    """
    old = spark.read.schema(schema).parquet(path)
    # At most shards x BLOCKS rows, whatever the corpus holds.
    held = old.groupBy("shard", "block").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    blocks = {(row["shard"], row["block"]): row["size"] for row in held}
    moves = plan_moves(blocks, shards)
    giving = sorted({shard for shard, _ in moves})
    moved = F.broadcast(spark.createDataFrame([(*k, v) for k, v in moves.items()], "shard int, block int, to int"))
    rewritten = old.where(F.col("shard").isin(giving)).join(moved, ["shard", "block"], "left")
    rewritten.withColumn("shard", F.coalesce("to", "shard")).drop("to").write.option("compression", "zstd").partitionBy("shard").parquet(new_path)
    current = old.where(~F.col("shard").isin(giving)).unionByName(spark.read.schema(schema).parquet(new_path))

    counts, before, at = {(row["shard"], row["block"]): row["n"] for row in held}, [], defaultdict(int)
    for origin, block in sorted(counts):
        shard = moves.get((origin, block), origin)
        before.append((shard, origin, block, at[shard]))
        at[shard] += counts[origin, block]
    offsets = F.broadcast(spark.createDataFrame(before, "shard int, origin int, block int, before long"))
    within = F.row_number().over(Window.partitionBy("shard", "origin", "block").orderBy("doc_id"))
    return current.withColumn("within", within).join(offsets, ["shard", "origin", "block"]).withColumn("slot", F.col("before") + F.col("within") - 1)


def by_source(shards: int = SHARDS):
    """Shard of a document whose source is kept together."""
    return F.pmod(F.xxhash64("source"), F.lit(shards)).cast("int")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard the corpus by source, then even out the shards' bytes with the fewest moves.

    Null texts count as empty and rows without doc_id share one block.  Rows
    that repeat a doc_id each get a slot.  An empty table gives an empty result.
    """
    scratch = Scratch(spark)
    path, new_path = scratch.path("shards"), scratch.path("rebalanced")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    schema = write_shards(documents, path, by_source())
    return rebalance(spark, path, new_path, schema).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
