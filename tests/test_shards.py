"""Shards, staging, unification and seeded splits: exact sizes, disjointness and round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shardwise.operators import ordering
from tests.oracle import duck_connection

KEY = ["row_id", "batch_id", "line_no"]


def _n_rows(tables_dir):
    return duck_connection(tables_dir).execute("SELECT COUNT(*) FROM census_rows").fetchone()[0]


@pytest.mark.parametrize(
    "n,shares,cuts",
    [
        (0, (0, 0, 0), (0, 0, 0)),
        (1, (0, 0, 1), (0, 0, 1)),
        (2, (0, 0, 2), (0, 1, 1)),
        (9, (3, 2, 4), (3, 3, 3)),
        (10, (4, 3, 3), (4, 3, 3)),
        (90, (36, 27, 27), (36, 26, 28)),
    ],
)
def test_split_sizes_follow_both_rounding_rules(spark, n, shares, cuts):
    df = spark.createDataFrame([(i, i % 3) for i in range(n)], "k bigint, v int")
    for fn, expected in ((ordering.split_by_shares, shares), (ordering.split_by_cuts, cuts)):
        got = {r["shard"]: r["count"] for r in fn(df, ["k"]).groupBy("shard").count().collect()}
        assert tuple(got.get(s, 0) for s in ("master", "worker1", "worker2")) == expected


def test_split_divides_copies_at_a_cut_and_moves_no_other_row(spark):
    # A group of copies that holds more than half of the rows, so that both cuts fall on it.
    rows = [(1, "copy")] * 60 + [(i, "row") for i in range(2, 42)]
    df = spark.createDataFrame(rows, "k bigint, hash string").repartition(5)
    split = ordering.split_by_shares(df, ["k"])
    assert {r["shard"]: r["count"] for r in split.groupBy("shard").count().collect()} == {"master": 40, "worker1": 30, "worker2": 30}
    assert sorted((r["k"], r["hash"]) for r in split.collect()) == sorted(rows)
    distinct = spark.range(5000).withColumn("text", F.lit("x"))
    plan = ordering.split_by_cuts(distinct, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("spread", [2**3, 2**20, 2**62])
def test_cut_points_find_the_rank_in_any_distribution(spark, spread):
    values = [(i * 2654435761 % (2 * spread) - spread) // 3 * 3 for i in range(2000)]
    hashes = spark.createDataFrame([(v,) for v in values], "hash bigint")
    ranks = [0, 1, 777, 1999]
    for rank, point in zip(ranks, ordering.find_cut_points(hashes, ranks)):
        assert point == ordering.CutPoint(sorted(values)[rank], rank - sorted(values).index(sorted(values)[rank]))


def test_slice_rows_takes_a_half_open_range(spark):
    take = lambda **bounds: [r["id"] for r in ordering.slice_rows(spark.range(6), "id", **bounds).collect()]
    assert (take(lo=2, hi=4), take(hi=1), take(lo=5), take()) == ([2, 3], [0], [5], list(range(6)))


def test_shuffled_index_is_gapless_and_stable_with_copies(spark):
    # A hot group of identical copies next to distinct rows.
    rows = [(7, 1)] * 300 + [(i, 2) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, v int")
    a = ordering.shuffled_index(df, ["k", "v"]).collect()
    b = ordering.shuffled_index(df.repartition(5), ["k", "v"]).collect()
    assert sorted(r["row_position"] for r in a) == list(range(800))
    assert sorted((r["row_position"], r["k"], r["v"]) for r in a) == sorted(
        (r["row_position"], r["k"], r["v"]) for r in b
    )


def test_running_totals_match_a_plain_window(spark):
    df = spark.createDataFrame([(g, i, i * 2 + g) for g in range(3) for i in range(200)], "g int, i int, v int")
    got = ordering.running_totals(df, ["i"], {"s": F.col("v").cast("long")}, partition_by=["g"], num_ranges=7)
    rows = {(r["g"], r["i"]): (r["s"], r["s_total"]) for r in got.collect()}
    for g in range(3):
        acc = 0
        total = sum(i * 2 + g for i in range(200))
        for i in range(200):
            acc += i * 2 + g
            assert rows[(g, i)] == (acc, total)
