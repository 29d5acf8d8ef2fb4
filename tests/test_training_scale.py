"""How training work is dealt out: even tasks, shared fits and shared evaluations."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shardwise.operators import evaluation, modeling
from shardwise.plans import training
from shardwise.sources import feature_store
from shardwise.sources.feature_store import read_feature_table, write_feature_table


def _people(spark, n):
    """Made-up feature rows of two nodes, in one partition; the label follows the education years."""
    years = (F.col("id") % 16).cast("int")
    category = F.when(F.col("id") % 3 == 0, "A").otherwise("B")
    inputs = [category.alias(c) for c in modeling.CENSUS.categorical]
    return spark.range(0, n, 1, 1).select(
        F.col("id").alias("row_id"), F.col("id").alias("batch_id"), F.lit(1).alias("line_no"),
        F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("node_id"),
        ((years > 9) | (F.col("id") % 7 == 0)).cast("int").alias("is_high_income"),
        years.alias("education_num"), (F.col("id") % 60).cast("int").alias("hours_per_week"),
        (F.col("id") % 5).cast("double").alias("capital_ratio"), *inputs,
    )


def test_feature_rows_are_gathered_by_node_before_the_write(spark, scratch_dir):
    rows = _people(spark, 400).repartition(8)
    path = os.path.join(scratch_dir, "features")
    write_feature_table(rows, path)
    for node in ("small", "large"):
        files = [f for f in os.listdir(os.path.join(path, f"node_id={node}")) if f.endswith(".parquet")]
        assert len(files) == 1
    back = read_feature_table(spark, path, schema=rows.schema).select(*rows.columns)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_a_task_of_a_fit_holds_few_rows_whatever_the_table(spark, monkeypatch):
    monkeypatch.setattr(modeling, "ROWS_PER_TASK", 50)
    rows = _people(spark, 1000)
    dealt = modeling.dealt_evenly(rows, ["row_id"])
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 100
    assert dealt.distinct().count() == 1000


def test_candidates_of_the_same_model_share_one_fit(spark, monkeypatch):
    fitted = []
    logistic = modeling.logistic
    monkeypatch.setattr(modeling, "logistic", lambda penalty: fitted.append(penalty) or logistic(penalty))
    rows = _people(spark, 300).withColumn("fold", (F.col("row_id") % 3).cast("int"))
    candidates = [(1, modeling.Penalty(0.0, 0.0)), (2, modeling.Penalty(0.0, 1.0)), (3, modeling.Penalty(0.5, 1.0))]
    scores = dict(modeling.cross_validate(rows, candidates))
    assert len(fitted) == 6  # two models in each of three folds
    assert scores[1] == scores[2] > 0.7
    assert scores[3] == 0.5  # the penalty removes every coefficient


def test_all_runs_are_evaluated_in_one_pass(spark, scratch_dir, monkeypatch):
    calls = []
    report = evaluation.evaluation_report
    monkeypatch.setattr(evaluation, "evaluation_report", lambda *a, **k: calls.append(1) or report(*a, **k))
    monkeypatch.setattr(training, "feature_rows", lambda *_: _people(spark, 600))
    runs = {r["node_id"]: r for r in training.train_per_node(spark, scratch_dir).collect()}
    assert len(calls) == 1
    assert {run: r["n_train"] + r["n_test"] for run, r in runs.items()} == {"small": 150, "large": 450, training.ALL_ROWS_RUN: 600}
    for run in runs.values():
        assert 0.7 < run["auc_roc"] <= 1.0
        assert run["recall_weighted"] == pytest.approx(run["accuracy"])


def test_a_large_node_is_written_by_many_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(feature_store, "ROWS_PER_TASK", 100)
    # One input task, as a table in a single file has.
    rows = _people(spark, 2000)
    sizes = [r["count"] for r in feature_store.dealt_by(rows, "node_id").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 150
    path = os.path.join(scratch_dir, "features")
    write_feature_table(rows, path)
    assert len([f for f in os.listdir(os.path.join(path, "node_id=large")) if f.endswith(".parquet")]) >= 15
    back = read_feature_table(spark, path, schema=rows.schema).select(*rows.columns)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_the_whole_table_model_is_fitted_once_for_the_comparison_by_node(spark, scratch_dir, monkeypatch):
    fitted = []
    fit = training.holdout_model
    monkeypatch.setattr(training, "holdout_model", lambda split: fitted.append(1) or fit(split))
    monkeypatch.setattr(training, "feature_rows", lambda *_: _people(spark, 600))
    report = {r["node_id"]: r for r in training.global_model_metrics_by_node(spark, scratch_dir).collect()}
    assert set(report) == {"small", "large"}
    assert len(fitted) == 3  # one for each node and one for the whole table


def test_rows_are_dealt_out_without_gathering_them_in_memory(spark, monkeypatch):
    monkeypatch.setattr(feature_store, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(modeling, "ROWS_PER_TASK", 5)
    rows = _people(spark, 2000)
    for dealt in (feature_store.dealt_by(rows, "node_id"), modeling.dealt_evenly(rows, rows.columns)):
        # Spark's own limit for shuffles that write rows straight to files.
        assert 100 < dealt.select(F.spark_partition_id()).distinct().count() <= 200
        assert sorted(dealt.collect()) == sorted(rows.collect())


def test_tuning_deals_rows_out_once_for_all_folds(spark, monkeypatch):
    dealt = []
    deal = modeling.dealt_evenly
    monkeypatch.setattr(modeling, "dealt_evenly", lambda *a: dealt.append(1) or deal(*a))
    rows = _people(spark, 300).withColumn("fold", (F.col("row_id") % 3).cast("int"))
    assert dict(modeling.cross_validate(rows, [(1, modeling.Penalty(0.01, 0.0))]))[1] > 0.7
    assert len(dealt) == 1
