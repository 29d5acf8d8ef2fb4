"""Audit jobs against their reference SQL and hand-made rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shardwise.columns import ATTRIBUTE_CELLS
from shardwise.operators import loads


def test_line_versions_follow_changes_gaps_and_unchanged_reloads(spark):
    # Loads 1 to 5 of one file, one a day; load 6 shares its time with load 5, which it replaces.
    days = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5}
    ages = {
        1: {1: "30", 2: "30", 3: "31", 4: "31", 6: "31"},  # corrected once
        2: {1: None, 2: None, 4: None, 6: None},  # gone in load 3, back in load 4
        3: {5: "40"},  # only in the load that never counted
    }
    batches = spark.createDataFrame(
        [(b, "file", datetime(2026, 1, d)) for b, d in days.items()], "batch_id long, shard_file string, loaded_at timestamp"
    )
    lines = [(7, "node", b, line, age) for line, held in ages.items() for b, age in held.items()]
    rows = spark.createDataFrame(lines * 2, "row_id long, node_id string, batch_id long, line_no int, age string")
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in ATTRIBUTE_CELLS if c != "age"})
    got = loads.line_versions(rows, batches).orderBy("line_no", "valid_from").collect()
    assert [(r["line_no"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["batch_id"], r["age"]) for r in got] == [
        (1, 1, 3, 1, "30"), (1, 3, None, 3, "31"), (2, 1, 3, 1, None), (2, 4, None, 4, None),
    ]
