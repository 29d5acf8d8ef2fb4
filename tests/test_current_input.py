"""Jobs follow the input as it grows, and empty or odd input has a defined result."""

from __future__ import annotations

import pytest

from shardwise.operators import evaluation, profiling
from shardwise.session import work_dir
from shardwise.sources import staging, tables


@pytest.fixture()
def growing(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(f"{small_dir}/census_rows.parquet")

    def land(share: float) -> str:
        rows.where(f"pmod(xxhash64(batch_id, line_no), 100) < {100 * share}").write.mode("overwrite").parquet(
            f"{scratch_dir}/census_rows.parquet"
        )
        return scratch_dir

    return land


def test_empty_scored_table_has_one_report_row(spark):
    scored = spark.createDataFrame([], "label int, score double, prediction int")
    row = evaluation.evaluation_report(scored, "run").collect()
    assert len(row) == 1 and row[0]["run_id"] == "run" and row[0]["auc_roc"] == 0.0 and row[0]["tp"] == 0


def test_quantiles_of_a_column_without_values(spark):
    rows = profiling.approx_quantiles(spark.createDataFrame([(1, None), (3, None)], "a int, b int"), ["a", "b"], [0.0, 1.0])
    assert {(r[0], r[1]): r[2] for r in rows.collect()} == {("a", 0.0): 1, ("a", 1.0): 3, ("b", 0.0): None, ("b", 1.0): None}


def test_node_ids_like_numbers_stay_text_and_vanished_nodes_go(spark, scratch_dir):
    staging.stage_all(spark.createDataFrame([("001", 1), ("gone", 2)], "node_id string, x int"), scratch_dir)
    rows = spark.createDataFrame([("001", 5), ("002", 6)], "node_id string, x int")
    staging.stage_all(rows, scratch_dir)
    assert staging.stage_node(rows, scratch_dir, "001").collect() == [("001", 5)]
    staged = spark.read.schema(rows.schema).parquet(scratch_dir)
    assert sorted(tuple(r) for r in staged.select("node_id", "x").collect()) == [("001", 5), ("002", 6)]


def test_job_folder_of_a_remote_table_folder_is_the_same_everywhere(spark, monkeypatch, scratch_dir):
    before = work_dir(spark, "hdfs://host/tables", "x")
    monkeypatch.chdir(scratch_dir)
    assert work_dir(spark, "hdfs://host/tables/", "x") == before


def test_csv_cells_with_line_breaks_stay_whole(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 'clerk\nand "cook"'), (2, " plain ")], "row_id long, occupation string")
    tables.write_csv(rows, f"{scratch_dir}/csv")
    read = tables.read_csv(spark, f"{scratch_dir}/csv", rows.schema, line_breaks_in_cells=True)
    assert sorted(read.collect()) == sorted(rows.collect())
