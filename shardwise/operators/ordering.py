"""Distributed running totals, seeded shuffles, exact splits and seeded draws.

A running total in a global order is what an unpartitioned window computes,
and Spark runs such a window in a single task.  ``running_totals`` instead
range-partitions the rows on the order (so every range is one balanced task),
totals each range, turns the small table of range totals into offsets, and
adds a window *within* each range.  Rows never gather in one task, whatever
the skew of the grouping keys, as long as the order keys are unique.

Seeded draws hash a row's identifying columns with a salt and the seed, so a
row's draw depends only on the row and the seed, never on partitioning or
input order.  Independent salts keep the shuffle, the holdout and the folds
independent of each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardwise.session import shuffle_partitions, sized_broadcast

# Salts that keep the seeded draws of different steps independent.
SHUFFLE_SALT = "split"
HOLDOUT_SALT = "holdout"
FOLD_SALT = "fold"

_UNIT_BITS = 53
_HASH_BITS, _STEP_BITS = 64, 16


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key_cond(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sums: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    num_ranges: int | None = None,
    totals: bool = True,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` in ``order_by`` order.

    Within each ``partition_by`` group (or over the whole table) the column
    ``<name>`` holds the sum of the expression over all rows up to and
    including this one; with ``totals`` the column ``<name>_total`` holds the
    group's total.  The order keys must be unique within a group.

    The ranged rows are checkpointed once so that the range totals and the
    final pass read the same rows without recomputing the shuffle.
    """
    spark = df.sparkSession
    ranges = num_ranges or shuffle_partitions(spark)
    order_cols = [_as_col(c) for c in order_by]
    names = list(sums)
    valued = df.withColumns({f"__v_{n}": e for n, e in sums.items()})
    ranged = (
        valued.repartitionByRange(ranges, *[F.col(p) for p in partition_by], *order_cols)
        .withColumn("__range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    keys = ["__range", *partition_by]
    range_sums = ranged.groupBy(*keys).agg(*[F.sum(f"__v_{n}").alias(f"__s_{n}") for n in names])
    before = Window.partitionBy(*partition_by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*partition_by)
    offsets = range_sums.select(
        *keys,
        *[F.coalesce(F.sum(f"__s_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in names],
        *([F.sum(f"__s_{n}").over(whole).alias(f"{n}_total") for n in names] if totals else []),
    )
    offsets = sized_broadcast(offsets)
    joined = ranged.join(offsets, _key_cond(ranged, offsets, keys), "inner").select(
        ranged["*"], *[offsets[c] for c in offsets.columns if c not in keys]
    )
    within = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined.withColumns(
        {n: F.sum(f"__v_{n}").over(within) + F.col(f"__o_{n}") for n in names}
    )
    return out.drop("__range", *[f"__v_{n}" for n in names], *[f"__o_{n}" for n in names])


def seeded_hash(cols: Sequence[str | Column], seed: int, salt: str) -> Column:
    """A 64-bit hash of the identifying columns, the salt and the seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *[_as_col(c) for c in cols])


def seeded_unit(cols: Sequence[str | Column], seed: int, salt: str) -> Column:
    """A pseudo-random double in [0, 1) that depends only on the row and the seed."""
    bits = seeded_hash(cols, seed, salt).bitwiseAND(F.lit((1 << _UNIT_BITS) - 1))
    return bits.cast("double") / F.lit(float(1 << _UNIT_BITS))


def shuffled_index(
    df: DataFrame,
    key: Sequence[str],
    seed: int = 42,
    out: str = "row_position",
    salt: str = SHUFFLE_SALT,
) -> DataFrame:
    """Add a gapless 0-based position in a seeded pseudo-random order.

    The order is by a 128-bit seeded hash of ``key``; rows equal in ``key``
    (repeated copies) share the hash and are told apart by a row id, so a hot
    group of copies is still spread over many ranges.  Copies are
    interchangeable, so the result as a multiset does not depend on
    partitioning.  Adds ``<out>`` and ``<out>_count`` (the row count).
    """
    keyed = df.withColumns(
        {
            "__h1": seeded_hash(key, seed, salt),
            "__h2": seeded_hash(key, seed, salt + ":2"),
            "__tie": F.monotonically_increasing_id(),
        }
    )
    ranked = running_totals(keyed, ["__h1", "__h2", "__tie"], {"__pos": F.lit(1).cast("long")})
    return ranked.select(
        *df.columns,
        (F.col("__pos") - 1).alias(out),
        F.col("__pos_total").alias(f"{out}_count"),
    )


def scramble_each(df: DataFrame, key: Sequence[str], columns: Sequence[str], seed: int = 42) -> DataFrame:
    """Repeat the rows once as they are and once per column with that column's values dealt out anew.

    ``scrambled`` names the column, and is empty for the unchanged rows.  Every value, NULL included, stays
    as frequent as it was.  Two seeded orders of the rows say who gives to whom, whatever the partitioning.
    """
    takers = shuffled_index(df, key, seed, out="__place", salt="take")
    givers = shuffled_index(df.select(*key, *[c for c in columns if c not in key]), key, seed, out="__place", salt="give")
    pairs = takers.join(givers.select("__place", F.struct(*columns).alias("__given")), "__place")
    dealt = [
        F.struct(F.lit(name).alias("scrambled"), *[F.col(f"__given.{c}" if c == name else c).alias(c) for c in columns])
        for name in ["", *columns]
    ]
    return pairs.select(*[c for c in df.columns if c not in columns], F.inline(F.array(*dealt)))


@dataclass(frozen=True)
class CutPoint:
    """Where a cut falls in hash order: before the row ``copies`` places into those with this hash."""

    hash: int
    copies: int


def find_cut_points(hashes: DataFrame, ranks: Sequence[int]) -> list[CutPoint]:
    """The cut before each 0-based rank in the order of the LONG column ``hash``; ranks must be below the row count.

    The hash is narrowed down 16 bits at a time.  Each pass counts rows by the next 16 bits, only among
    those that share the bits found so far, so at most 65,536 counts per cut reach the driver and no row moves.
    """
    found: list[int | None] = [None] * len(ranks)
    left, points = list(ranks), [None] * len(ranks)
    for known in range(0, _HASH_BITS, _STEP_BITS):
        inside = hashes.where(F.shiftright("hash", _HASH_BITS - known).isin(sorted(set(found)))) if known else hashes
        counts = inside.groupBy(F.shiftright("hash", _HASH_BITS - known - _STEP_BITS).alias("prefix")).agg(
            F.count(F.lit(1)).alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        ordered = sorted(counts.collect(), key=lambda row: row["prefix"])
        for i, parent in enumerate(found):
            single = False
            for row in ordered:
                if known and row["prefix"] >> _STEP_BITS != parent:
                    continue
                if left[i] < row["n"]:
                    found[i], points[i] = row["prefix"], CutPoint(row["low"], left[i])
                    single = row["low"] == row["high"]
                    break
                left[i] -= row["n"]
            if not single:
                points[i] = None
        if all(points):
            break
    return points


def _split_at(df: DataFrame, key: Sequence[str], cuts: Callable[[int], Sequence[int]], names: Sequence[str], seed: int, out: str) -> DataFrame:
    """Name each row's shard, cut before the ranks ``cuts(row count)`` of a seeded order, without shuffling the rows.

    The order is by a seeded hash of ``key``.  Only rows whose hash a cut divides, which are copies of one
    row, are ranked among each other; all others learn their shard from their own hash.
    """
    hashed = df.withColumn("__hash", seeded_hash(key, seed, SHUFFLE_SALT))
    hashes = hashed.select(F.col("__hash").alias("hash"))
    n = hashes.count()
    if not n:
        return df.withColumn(out, F.lit(names[0]))
    points = find_cut_points(hashes, cuts(n))

    def shard(rank: Column) -> Column:
        passed = F.lit(0)
        for point in points:
            behind = (F.col("__hash") > point.hash) | ((F.col("__hash") == point.hash) & (rank >= point.copies))
            passed = passed + behind.cast("int")
        return F.get(F.array(*map(F.lit, names)), passed)

    divided = [point.hash for point in points if point.copies]
    if not divided:
        return hashed.withColumn(out, shard(F.lit(0))).drop("__hash")
    whole = hashed.where(~F.col("__hash").isin(divided)).withColumn(out, shard(F.lit(0)))
    copies = hashed.where(F.col("__hash").isin(divided)).withColumn("__tie", F.monotonically_increasing_id())
    ranked = running_totals(copies, ["__tie"], {"__rank": F.lit(1).cast("long")}, partition_by=["__hash"], totals=False)
    return whole.drop("__hash").unionByName(ranked.withColumn(out, shard(F.col("__rank") - 1)).select(*df.columns, out))


def split_by_shares(
    df: DataFrame,
    key: Sequence[str],
    shares: tuple[float, float] = (0.4, 0.3),
    names: Sequence[str] = ("master", "worker1", "worker2"),
    seed: int = 42,
    out: str = "shard",
) -> DataFrame:
    """Exact shards of floor(s1*n), floor(s2*n) and the remaining rows after a seeded shuffle."""
    ends = lambda n: (math.floor(shares[0] * n), math.floor(shares[0] * n) + math.floor(shares[1] * n))
    return _split_at(df, key, ends, names, seed, out)


def split_by_cuts(
    df: DataFrame,
    key: Sequence[str],
    cuts: tuple[float, float] = (0.4, 0.7),
    names: Sequence[str] = ("master", "worker1", "worker2"),
    seed: int = 42,
    out: str = "shard",
) -> DataFrame:
    """Shards cut at positions floor(c1*n) and floor(c2*n) of a seeded shuffle."""
    return _split_at(df, key, lambda n: [math.floor(cut * n) for cut in cuts], names, seed, out)


def train_test_split(
    df: DataFrame,
    key: Sequence[str],
    train_share: float = 0.8,
    seed: int = 42,
    out: str = "is_train",
) -> DataFrame:
    """Mark each row as training with probability ``train_share`` by a seeded draw.

    Repeated copies of a row share their draw and so land together.
    """
    return df.withColumn(out, seeded_unit(key, seed, HOLDOUT_SALT) < F.lit(train_share))


def assign_folds(df: DataFrame, key: Sequence[str], k: int = 3, seed: int = 42, out: str = "fold") -> DataFrame:
    """Give each row a fold 0..k-1 by a seeded draw independent of the holdout draw."""
    return df.withColumn(out, F.floor(seeded_unit(key, seed, FOLD_SALT) * F.lit(k)).cast("int"))


def slice_rows(df: DataFrame, index: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows whose ``index`` lies in the half-open range [lo, hi)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(index) >= lo)
    if hi is not None:
        cond = cond & (F.col(index) < hi)
    return df.where(cond)
