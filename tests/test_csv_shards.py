"""CSV shards with their own headers, written by hand for these tests."""

from __future__ import annotations

import os

import pytest

from shardwise.columns import ATTRIBUTE_CELLS
from shardwise.sources.csv_shards import read_csv_shards, stage_csv_shards
from shardwise.sources.staging import EmptyShardError
from shardwise.sources.tables import MissingInputError

HEADER = "age,workclass,fnlwgt,education,education.num,marital.status,occupation,relationship,race,sex,capital.gain,capital.loss,hours.per.week,native.country,income"
LINE = [" 40", "?", "NA", "a, b", "9.0", 'say "x"', "two\nlines", "c:\\d\\", "w", "m ", "0", "0", "", "Nørhavn", ">50K."]


def put(landing, node, batch, header, *lines):
    folder = os.path.join(landing, f"node_id={node}", f"batch_id={batch}")
    os.makedirs(folder, exist_ok=True)
    quoted = [",".join('"' + cell.replace('"', '""') + '"' for cell in line) for line in lines]
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as file:
        file.write("\n".join([header, *quoted]) + "\n")


def cells(df, **where):
    rows = df.collect()
    return [tuple(r[c] for c in ATTRIBUTE_CELLS) for r in rows if all(r[k] == v for k, v in where.items())]


WANTED = tuple(cell or None for cell in LINE)


def test_headers_in_any_order_and_spelling_give_the_same_cells(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    put(landing, "master", 1, HEADER, LINE, LINE)
    put(landing, "007", 2, "\ufeff" + HEADER.replace(".", "_"), LINE)
    names = HEADER.split(",")
    put(landing, "b", 3, ",".join(f'"{name}"' for name in reversed(names)), LINE[::-1])
    found = read_csv_shards(spark, landing)
    assert cells(found, node_id="master", batch_id=1) == [WANTED] * 2
    assert cells(found, node_id="007", batch_id=2) == cells(found, node_id="b", batch_id=3) == [WANTED]


def test_missing_and_unknown_columns(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    put(landing, "a", 1, "sex,remark,age", ["m", "ignored", "38.5"])
    put(landing, "a", 2, HEADER)
    (row,) = read_csv_shards(spark, landing).collect()
    assert row["sex"] == "m" and row["age"] == "38.5"
    assert [row[c] for c in ATTRIBUTE_CELLS if c not in ("sex", "age")] == [None] * 13


def test_staging_a_node_again_replaces_only_that_node(spark, scratch_dir):
    landing, staged = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "staged")
    put(landing, "a", 1, HEADER, LINE)
    put(landing, "b", 2, HEADER, LINE)
    assert stage_csv_shards(spark, landing, staged).count() == 2
    put(landing, "a", 1, HEADER, LINE, LINE, LINE)
    put(landing, "b", 2, HEADER, LINE, LINE)
    again = stage_csv_shards(spark, landing, staged, node="a")
    assert {r["node_id"]: r["count"] for r in again.groupBy("node_id").count().collect()} == {"a": 3, "b": 1}
    with pytest.raises(EmptyShardError, match="'c'"):
        stage_csv_shards(spark, landing, staged, node="c")


def test_missing_landing_folder_is_named(spark, scratch_dir):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_csv_shards(spark, os.path.join(scratch_dir, "nowhere"))
