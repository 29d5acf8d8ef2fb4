"""Estimates about groups of people: weighted population shares, and how a model treats each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.operators import cleaning, modeling
from shardwise.plans import duck_sql as q
from shardwise.plans.audits import LATEST_RECORD_PER_PERSON_SQL, latest_record_per_person
from shardwise.plans.training import feature_rows, holdout, holdout_model

POPULATION_GROUPS = ("age_bucket", "sex", "native_country")
FAIRNESS_GROUPS = ("race", "sex", "native_country")


def population_income_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People and their share of high incomes by age band, sex and country, at every level of subtotal.

    Each person's latest record stands for ``fnlwgt`` people.  ``grouped_by`` names the columns of a row's
    level; it also tells a group of missing values from a subtotal, which are both NULL.
    """
    people = cleaning.prepare_features(latest_record_per_person(spark, tables_dir), keep=["row_id"])
    weight = F.coalesce(F.col("fnlwgt"), F.lit(0)).cast("long")
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in POPULATION_GROUPS])
    totals = people.cube(*POPULATION_GROUPS).agg(
        level.alias("grouped_by"), F.count(F.lit(1)).alias("n_persons"), F.sum(weight).alias("population"),
        F.sum(F.when(F.col("is_high_income") == 1, weight).otherwise(0)).alias("high_population"),
    )
    share = F.try_divide(F.col("high_population").cast("double"), F.col("population"))
    return totals.select("grouped_by", *POPULATION_GROUPS, "n_persons", "population", "high_population", share.alias("high_share"))


POPULATION_INCOME_ESTIMATES_SQL = (
    f"WITH p AS ({LATEST_RECORD_PER_PERSON_SQL}), {q.features_cte(source='p', keep='row_id')}, t AS (SELECT "
    + "concat_ws(',', " + ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in POPULATION_GROUPS)
    + f") AS grouped_by, {', '.join(POPULATION_GROUPS)}, COUNT(*)::BIGINT AS n_persons, "
    "SUM(COALESCE(fnlwgt, 0))::BIGINT AS population, "
    "SUM(CASE WHEN is_high_income = 1 THEN COALESCE(fnlwgt, 0) ELSE 0 END)::BIGINT AS high_population "
    f"FROM features GROUP BY CUBE ({', '.join(POPULATION_GROUPS)})) "
    "SELECT *, high_population::DOUBLE / NULLIF(population, 0) AS high_share FROM t"
)


def group_rates(predictions: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Selection and error rates of each value of each attribute, from rows with ``label`` and ``prediction``.

    NULL is a value, and a rate without rows to divide by is 0.
    """
    each = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in attributes]))
    high, chosen = F.col("label") == 1, F.col("prediction") == 1
    counts = predictions.select("label", "prediction", each.alias("group")).groupBy("group.attribute", "group.group_value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(high).alias("n_high"), F.count_if(chosen).alias("n_predicted_high"),
        F.count_if(high & chosen).alias("tp"), F.count_if(~high & chosen).alias("fp"),
    )
    rate = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    return counts.select(
        "attribute", "group_value", "n_rows", "n_high", "n_predicted_high",
        rate(F.col("n_predicted_high"), F.col("n_rows")).alias("selection_rate"),
        rate(F.col("tp"), F.col("n_high")).alias("true_positive_rate"),
        rate(F.col("fp"), F.col("n_rows") - F.col("n_high")).alias("false_positive_rate"),
    )


def fairness_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the baseline model predicts a high income, and errs, in each group of race, sex and country."""
    split = holdout(feature_rows(spark, tables_dir))
    test = modeling.with_label(split.where(~F.col("is_train")))
    return group_rates(modeling.predict(holdout_model(split), test, keep=["label", *FAIRNESS_GROUPS]), FAIRNESS_GROUPS)
