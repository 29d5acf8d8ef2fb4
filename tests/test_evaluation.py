"""The metric operators on hand-checked scored tables, and the run metrics store."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shardwise.operators import evaluation

def _scored(spark):
    pos = [0.9, 0.8, 0.6, 0.4, 0.2]
    neg = [0.9, 0.5, 0.3, 0.1, 0.1, 0.05]
    rows = [(1.0, s) for s in pos] + [(0.0, s) for s in neg]
    df = spark.createDataFrame(rows, "label double, score double")
    return df.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))


def test_metrics_on_a_hand_checked_table(spark):
    r = evaluation.evaluation_report(_scored(spark), "t").first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (3, 1, 5, 2)
    assert r["precision_pos"] == pytest.approx(0.75)
    assert r["recall_pos"] == pytest.approx(0.6)
    assert r["f1_pos"] == pytest.approx(0.666667, abs=1e-6)
    assert r["auc_roc"] == pytest.approx(0.75)
    assert r["auc_pr"] == pytest.approx(0.604643, abs=1e-6)
    assert r["accuracy"] == pytest.approx(0.727273, abs=1e-6)
    assert r["f1_weighted"] == pytest.approx(0.722611, abs=1e-6)
    assert r["precision_weighted"] == pytest.approx(0.730519, abs=1e-6)
    assert r["recall_weighted"] == pytest.approx(r["accuracy"])


def test_one_class_tables(spark):
    df = _scored(spark)
    only_pos = evaluation.curve_areas(df.where("label = 1")).first()
    only_neg = evaluation.curve_areas(df.where("label = 0")).first()
    assert (only_pos["auc_roc"], only_pos["auc_pr"]) == (1.0, 1.0)
    assert (only_neg["auc_roc"], only_neg["auc_pr"]) == (0.0, 0.0)


def test_exact_areas_agree_with_mllib(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    df = _scored(spark)
    ours = evaluation.curve_areas(df).first()
    for metric, key in (("areaUnderROC", "auc_roc"), ("areaUnderPR", "auc_pr")):
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName=metric, numBins=0)
        assert ours[key] == pytest.approx(ev.evaluate(df), abs=1e-9)
