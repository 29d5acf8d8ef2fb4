"""Feature statistics, the model jobs and the threshold and calibration reports, against brute force."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shardwise.operators import evaluation, features, ordering
from shardwise.operators.features import CENSUS
from shardwise.plans import training


def test_exact_lower_medians_match_brute_force(spark):
    rows = [(1, 5.0), (2, None), (10, 1.0), (5, 1.0), (None, 2.0), (2, None), (7, 9.0)]
    df = spark.createDataFrame(rows, "a int, b double")
    got = {r["column_name"]: r["median"] for r in features.exact_lower_medians(df, ["a", "b"]).collect()}
    for col, idx in (("a", 0), ("b", 1)):
        values = sorted(r[idx] for r in rows if r[idx] is not None)
        assert got[col] == values[math.ceil(len(values) / 2) - 1]


def test_all_null_median_names_the_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    with pytest.raises(Exception, match="all-NULL column: a"):
        features.exact_lower_medians(df, ["a"]).collect()


def test_category_dictionary_orders_by_count_then_value(spark):
    rows = [("x",), ("y",), ("y",), ("b",), ("a",), ("b",), (None,), ("y",)]
    df = spark.createDataFrame(rows, "c string")
    got = sorted((r["idx"], r["category_value"], r["n_rows"]) for r in features.category_dictionary(df, ["c"]).collect())
    assert got == [(0, "y", 3), (1, "b", 2), (2, "a", 1), (3, "x", 1)]


def _brute_sweep(rows, t):
    tp = sum(1 for y, s in rows if y == 1 and s is not None and s > t)
    fp = sum(1 for y, s in rows if y == 0 and s is not None and s > t)
    tn = sum(1 for y, s in rows if y == 0 and not (s is not None and s > t))
    fn = sum(1 for y, s in rows if y == 1 and not (s is not None and s > t))
    return tp, fp, tn, fn


def test_threshold_sweep_matches_brute_force(spark):
    # Scores sit exactly on thresholds, repeat, and one row has no score or no label.
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (1, 0.3), (0, 0.3), (0, 0.1), (1, 0.95), (0, 0.05), (1, None),
            (None, 0.7), (0, 0.99), (1, 0.0), (0, 1.0)]
    df = spark.createDataFrame(rows, "label int, score double")
    thresholds = [0.0, 0.1, 0.3, 0.5, 0.75, 0.95, 0.3]
    got = {r["threshold"]: r for r in evaluation.threshold_sweep(df, thresholds).collect()}
    assert sorted(got) == sorted(set(thresholds))
    for t, r in got.items():
        tp, fp, tn, fn = _brute_sweep(rows, t)
        assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (tp, fp, tn, fn), t
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        assert r["precision_pos"] == pytest.approx(precision)
        assert r["recall_pos"] == pytest.approx(recall)
        assert r["accuracy"] == pytest.approx((tp + tn) / (tp + fp + tn + fn))


def test_calibration_bins_cover_every_scored_row(spark):
    rows = [(i % 3 == 0 and 1 or 0, i / 200.0) for i in range(200)] + [(1, None)]
    df = spark.createDataFrame(rows, "label int, score double")
    bins = sorted(evaluation.calibration_bins(df, num_bins=10).collect(), key=lambda r: r["bin"])
    assert [b["bin"] for b in bins] == list(range(1, 11))
    assert sum(b["n_rows"] for b in bins) == 200
    assert all(abs(b["n_rows"] - 20) <= 1 for b in bins)
    for lo, hi in zip(bins, bins[1:]):
        assert lo["max_score"] < hi["min_score"]
    for b in bins:
        inside = [(y, s) for y, s in rows if s is not None and b["min_score"] <= s <= b["max_score"]]
        assert b["n_rows"] == len(inside)
        assert b["observed_rate"] == pytest.approx(sum(y for y, _ in inside) / len(inside))
        assert b["mean_score"] == pytest.approx(sum(s for _, s in inside) / len(inside))


@pytest.fixture(scope="module")
def baseline_run(spark, small_dir):
    return training.train_and_evaluate(spark, small_dir).first()


def test_baseline_run_metrics_are_consistent(baseline_run):
    r = baseline_run
    n = r["tp"] + r["fp"] + r["tn"] + r["fn"]
    assert n > 0
    assert r["accuracy"] == pytest.approx((r["tp"] + r["tn"]) / n)
    assert r["recall_weighted"] == pytest.approx(r["accuracy"])
    assert 0.5 < r["auc_roc"] <= 1.0


def test_sweep_at_the_model_threshold_equals_the_run(spark, small_dir, baseline_run):
    at_half = training.threshold_sweep(spark, small_dir).where(F.col("threshold") == 0.5).first()
    assert (at_half["tp"], at_half["fp"], at_half["tn"], at_half["fn"]) == (
        baseline_run["tp"], baseline_run["fp"], baseline_run["tn"], baseline_run["fn"]
    )


def test_holdout_predictions_cover_the_test_rows(spark, small_dir, baseline_run):
    preds = training.predict_holdout(spark, small_dir)
    assert preds.count() == baseline_run["tp"] + baseline_run["fp"] + baseline_run["tn"] + baseline_run["fn"]
    bad = preds.where((F.col("probability") < 0) | (F.col("probability") > 1)
                      | ((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0


def test_calibration_deciles_hold_every_holdout_row(spark, small_dir, baseline_run):
    bins = training.calibration_by_score_decile(spark, small_dir).collect()
    assert 1 <= len(bins) <= 10
    assert sum(b["n_rows"] for b in bins) == (
        baseline_run["tp"] + baseline_run["fp"] + baseline_run["tn"] + baseline_run["fn"]
    )


def test_coefficient_report_names_every_slot(spark, small_dir, baseline_run):
    report = training.coefficient_report(spark, small_dir).collect()
    slots = sorted(r["slot"] for r in report)
    assert slots == list(range(-1, len(report) - 1))
    numeric = [r["feature_column"] for r in report if r["category_value"] is None and r["slot"] >= 0]
    assert numeric == list(CENSUS.numeric)
    feats = training.holdout(training.feature_rows(spark, small_dir)).where("is_train")
    for col in CENSUS.categorical:
        seen = {r[0] for r in feats.select(col).where(F.col(col).isNotNull()).distinct().collect()}
        named = [r["category_value"] for r in report if r["feature_column"] == col]
        assert len(named) == len(seen) + 1, col
        assert set(named) == seen | {"__unknown"}, col


def test_grid_scores_mark_one_best(spark, small_dir):
    scores = training.cv_candidate_scores(spark, small_dir).collect()
    assert len(scores) == 9
    best = [r for r in scores if r["is_best"]]
    assert len(best) == 1
    top = max(r["mean_auc"] for r in scores)
    assert best[0]["mean_auc"] == top
    assert best[0]["candidate_id"] == min(r["candidate_id"] for r in scores if r["mean_auc"] == top)


def test_global_model_is_compared_on_each_nodes_own_holdout(spark, small_dir):
    report = training.global_model_metrics_by_node(spark, small_dir).collect()
    runs = {r["node_id"]: r for r in training.train_per_node(spark, small_dir).collect()}
    assert {r["node_id"] for r in report} == set(runs) - {training.ALL_ROWS_RUN}
    for r in report:
        assert r["n_test"] == runs[r["node_id"]]["n_test"]
        assert r["auc_roc_gain"] == pytest.approx(r["global_auc_roc"] - r["node_auc_roc"])
        assert r["node_auc_roc"] == pytest.approx(runs[r["node_id"]]["auc_roc"])


def test_scrambling_moves_one_column_and_keeps_its_values(spark):
    rows = [(i, i % 5 or None, f"v{i}", "same") for i in range(200)]
    df = spark.createDataFrame(rows + rows[:3], "k int, a int, b string, c string")
    found = [tuple(r) for r in ordering.scramble_each(df, ["k"], ["a", "b", "c"]).select("scrambled", *df.columns).collect()]
    again = ordering.scramble_each(df.repartition(7), ["k"], ["a", "b", "c"]).select("scrambled", *df.columns).collect()
    assert Counter(found) == Counter(map(tuple, again))
    whole = Counter(rows + rows[:3])
    for place, name in enumerate(["", "a", "b", "c"]):
        mine = [r[1:] for r in found if r[0] == name]
        for i in range(4):
            assert Counter(r[i] for r in mine) == Counter(r[i] for r in whole.elements())
        assert (Counter(mine) == whole) == (name in ("", "c"))
        others = [i for i in range(4) if i != place]
        assert Counter(tuple(r[i] for i in others) for r in mine) == Counter(tuple(r[i] for i in others) for r in whole.elements())


def test_input_importance_ranks_the_inputs_by_their_drop(spark, mid_dir):
    report = sorted(training.input_importance(spark, mid_dir).collect(), key=lambda r: r["importance_rank"])
    assert {r["column_name"] for r in report} == {*CENSUS.numeric, *CENSUS.categorical}
    assert [r["importance_rank"] for r in report] == list(range(1, 13))
    assert [r["auc_drop"] for r in report] == sorted((r["auc_drop"] for r in report), reverse=True)
    assert {r["column_name"] for r in report[:2]} == {"marital_status", "education_num"}
    run = training.train_and_evaluate(spark, mid_dir).first()
    assert {r["n_rows"] for r in report} == {run["tp"] + run["fp"] + run["tn"] + run["fn"]}
    assert all(r["auc_roc"] == pytest.approx(run["auc_roc"], abs=1e-9) for r in report)
