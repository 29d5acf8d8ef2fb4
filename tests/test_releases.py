"""Model releases, later outcomes and group estimates on small hand-made rows and on the smallest tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer

from shardwise.plans import estimates, outcomes
from tests.oracle import assert_same


def marked_model(spark, mark):
    """A model that can be told from others by what it returns."""
    step = SQLTransformer(statement=f"SELECT *, '{mark}' AS mark FROM __THIS__")
    return Pipeline(stages=[step]).fit(spark.range(1))


def test_quality_by_month_adds_up_by_hand(spark):
    january, march = date(2026, 1, 1), date(2026, 3, 1)
    rows = [(january, 0.9, 1.0, 1), (january, 0.6, 1.0, 0), (january, 0.6, 1.0, 1), (january, 0.1, 0.0, 0),
            (january, 0.2, 0.0, None), (march, 0.3, 0.0, None)]
    scored = spark.createDataFrame(rows, "month_start date, probability double, prediction double, label int")
    found = {r["month_start"]: tuple(r)[1:] for r in outcomes.quality_by_month(scored).collect()}
    # Of the four pairs of a high and a low income, three are in order and one is tied.
    assert found == {january: (5, 4, 2, 2, 1, 1, 0, 0.75, 0.875), march: (1, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
                     None: (6, 4, 2, 2, 1, 1, 0, 0.75, 0.875)}


def test_group_rates_by_hand(spark):
    rows = [("A", None, 1.0, 1.0), ("A", None, 1.0, 0.0), ("A", "F", 0.0, 1.0), ("B", "F", 0.0, 0.0)]
    predictions = spark.createDataFrame(rows, "race string, sex string, label double, prediction double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in estimates.group_rates(predictions, ("race", "sex")).collect()}
    assert found == {("race", "A"): (3, 2, 2, 2 / 3, 0.5, 1.0), ("race", "B"): (1, 0, 0, 0.0, 0.0, 0.0),
                     ("sex", None): (2, 2, 1, 0.5, 0.5, 0.0), ("sex", "F"): (2, 0, 1, 0.5, 0.0, 0.5)}


def test_population_estimates_match_sql_and_add_up(spark, odd_dir):
    found = estimates.population_income_estimates(spark, odd_dir)
    assert_same(found, estimates.POPULATION_INCOME_ESTIMATES_SQL, odd_dir)
    sums = found.groupBy("grouped_by").sum("n_persons", "population", "high_population").collect()
    assert len(sums) == 8 and len({tuple(r)[1:] for r in sums}) == 1
