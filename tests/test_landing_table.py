"""Compaction of the landing table, checked loads and streamed outcomes, with stops and late arrivals."""

from __future__ import annotations

from datetime import datetime

import pytest

from shardwise.columns import LANDED_SCHEMA
from shardwise.sources.landing_table import LandingTable
from shardwise.streaming import outcomes
from tests.oracle import assert_same, rows_of_spark


def landed(spark, *lines):
    """Landed rows of (batch_id, line_no), with a cell that tells them apart."""
    rows = [(10 * batch + line, "n", batch, line, str(line), *[None] * 14) for batch, line in lines]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def manifest(spark, *entries):
    rows = [(batch, file, datetime(2026, 1, day)) for batch, file, day in entries]
    return spark.createDataFrame(rows, "batch_id long, shard_file string, loaded_at timestamp").selectExpr(
        "*", "'n' as node_id", "loaded_at as extracted_at"
    )


def lines_in(table):
    return sorted((r["batch_id"], r["line_no"]) for r in table.read().collect())


def test_compaction_survives_stops_and_appends(spark, scratch_dir, monkeypatch):
    table = LandingTable(spark, f"{scratch_dir}/landing", LANDED_SCHEMA)
    known = manifest(spark, (1, "f", 1), (2, "f", 2))
    assert lines_in(table) == []
    table.append(landed(spark, (1, 1), (1, 2), (2, 1), (2, 1), (9, 1)))
    readers_view = table.read()
    with monkeypatch.context() as stopped:
        stopped.setattr(table, "record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            table.compact(known)
    assert len(lines_in(table)) == 5
    # A load that lands while the table is being compacted isn't lost.
    write = table.write_part
    monkeypatch.setattr(table, "write_part", lambda rows: (LandingTable(spark, table.root, LANDED_SCHEMA).append(landed(spark, (3, 1))), write(rows))[1])
    table.compact(known)
    monkeypatch.undo()
    assert lines_in(table) == [(2, 1), (3, 1), (9, 1)]
    assert readers_view.count() == 5
    table.compact(known)
    assert lines_in(table) == [(2, 1), (3, 1), (9, 1)]
    table.compact(manifest(spark, (1, "f", 1), (2, "f", 2), (9, "f", 3)))
    assert lines_in(table) == [(3, 1), (9, 1)]


@pytest.mark.parametrize("job, sql", [
    (outcomes.stream_request_outcomes, outcomes.STREAM_REQUEST_OUTCOMES_SQL),
])
def test_jobs_match_sql(spark, small_dir, odd_dir, job, sql):
    for tables_dir in (small_dir, odd_dir):
        assert_same(job(spark, tables_dir), sql, tables_dir)


def test_outcomes_do_not_depend_on_arrival_or_restarts(spark, small_dir, scratch_dir):
    requests = spark.read.parquet(f"{small_dir}/score_requests.parquet").repartition(3)
    reports = spark.read.parquet(f"{small_dir}/request_outcomes.parquet").repartition(4)
    whole, pieces = f"{scratch_dir}/whole", f"{scratch_dir}/pieces"
    requests.write.parquet(f"{whole}/requests")
    reports.write.parquet(f"{whole}/reports")
    outcomes.follow_outcomes(spark, f"{whole}/requests", f"{whole}/reports", f"{whole}/state")
    # Reports come first, newest before oldest, and the query is started again for each delivery.
    requests.limit(0).write.parquet(f"{pieces}/requests")
    newest = reports.orderBy("reported_at", ascending=False).limit(50)
    for late in (newest, reports.exceptAll(newest)):
        late.write.mode("append").parquet(f"{pieces}/reports")
        outcomes.follow_outcomes(spark, f"{pieces}/requests", f"{pieces}/reports", f"{pieces}/state", max_files_per_trigger=1)
    assert outcomes.current_outcomes(spark, f"{pieces}/state").count() == 0
    requests.write.mode("append").parquet(f"{pieces}/requests")
    outcomes.follow_outcomes(spark, f"{pieces}/requests", f"{pieces}/reports", f"{pieces}/state", max_files_per_trigger=1)
    first, second = (sorted(rows_of_spark(outcomes.current_outcomes(spark, f"{x}/state"))[1]) for x in (whole, pieces))
    assert first == second and len(first) == requests.count()
