"""Cleaning, feature preparation and profiling jobs over the landed census rows.

Each job is a single scan of ``census_rows`` with the cleaning projection
fused into it, followed by at most a couple of aggregations.  The SQL
constants state the same results for DuckDB.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from shardwise.columns import ATTRIBUTE_CELLS, CATEGORY_CELLS, NUMERIC_CELLS
from shardwise.functions.cells import parse_int
from shardwise.operators import cleaning, profiling
from shardwise.plans import duck_sql as q
from shardwise.plans.inputs import landed_rows
from shardwise.session import work_dir
from shardwise.sources.feature_store import read_feature_table, write_feature_table

log = logging.getLogger(__name__)

KEY = ["row_id", "batch_id", "line_no"]
MODEL_CATEGORIES = [*CATEGORY_CELLS, "age_bucket"]
NUMERIC_FEATURES = ["education_num", "hours_per_week", "capital_ratio", "fnlwgt"]


def features_with_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of every landed row, with ``node_id`` first (lazy, not written)."""
    return cleaning.prepare_features(landed_rows(spark, tables_dir), keep=["node_id", *KEY])


def written_features(spark: SparkSession, tables_dir: str, node: str | None = None) -> DataFrame:
    """Write the feature table of all landed rows, partitioned by node, and read it or one node's part.

    Every run writes a folder of its own, so the result follows the current
    input, and DataFrames of earlier runs keep the files they read.
    """
    features = features_with_node(spark, tables_dir)
    path = work_dir(spark, tables_dir, "features", uuid.uuid4().hex)
    write_feature_table(features, path)
    return read_feature_table(spark, path, node, features.schema).select(*features.columns)


def clean_census_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row cleaned: six INT measures, upper-cased categories, ``?`` to NULL, UNKNOWN fill."""
    return cleaning.clean_rows(landed_rows(spark, tables_dir))


CLEAN_CENSUS_ROWS_SQL = f"SELECT row_id, batch_id, line_no, {q.cleaned_select()} FROM census_rows"


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table of all landed rows and return its 14 feature columns."""
    df = written_features(spark, tables_dir)
    log.info("feature table schema: %s", df.schema.simpleString())
    return df.drop("node_id")


PREPARE_FEATURES_SQL = (
    f"WITH {q.features_cte()} SELECT row_id, batch_id, line_no, {', '.join(c for c in cleaning.FEATURE_COLUMNS)} "
    "FROM features"
)


def read_node_features(spark: SparkSession, tables_dir: str, node: str | None = None) -> DataFrame:
    """Feature rows of one node (or all), read from the written feature table."""
    return written_features(spark, tables_dir, node=node)


READ_NODE_FEATURES_SQL = (
    f"WITH {q.features_cte()} SELECT node_id, row_id, batch_id, line_no, "
    f"{', '.join(cleaning.FEATURE_COLUMNS)} FROM features"
)


def high_income_rate_by_age_workclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per age bucket, cleaned workclass and income label."""
    feats = features_with_node(spark, tables_dir)
    return profiling.row_count(feats, ["age_bucket", "workclass", "is_high_income"])


HIGH_INCOME_RATE_BY_AGE_WORKCLASS_SQL = (
    f"WITH {q.features_cte()} SELECT age_bucket, workclass, is_high_income, COUNT(*)::BIGINT AS n_rows "
    "FROM features GROUP BY ALL"
)


def null_counts_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per cleaned column, after casts and the ``?`` rule, before the UNKNOWN fill."""
    cleaned = cleaning.clean_rows(landed_rows(spark, tables_dir), keep=[], fill_unknown=False)
    return profiling.null_counts(cleaned, ATTRIBUTE_CELLS)


NULL_COUNTS_AFTER_CLEANING_SQL = (
    f"WITH c AS (SELECT {q.cleaned_select(fill=False)} FROM census_rows) SELECT "
    + ", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}" for c in ATTRIBUTE_CELLS)
    + " FROM c"
)

PROFILE_KEYS = ["age", "education", "native_country", "hours_per_week", "occupation"]


def raw_gain_max_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest capital gain (read as INT) per raw age, education, country, hours and occupation."""
    raw = landed_rows(spark, tables_dir)
    return profiling.group_max(raw, PROFILE_KEYS, parse_int("capital_gain"), "max_capital_gain")


RAW_GAIN_MAX_BY_PROFILE_SQL = (
    f"SELECT {', '.join(PROFILE_KEYS)}, MAX({q.to_int('capital_gain')}) AS max_capital_gain "
    "FROM census_rows GROUP BY ALL"
)


def workclass_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw workclass cell, most frequent first."""
    return profiling.value_counts(landed_rows(spark, tables_dir), "workclass")


WORKCLASS_VALUE_COUNTS_SQL = (
    "SELECT workclass, COUNT(*)::BIGINT AS n FROM census_rows GROUP BY 1 ORDER BY n DESC, workclass NULLS LAST"
)


def top_workclass_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent raw workclass cells with a total tie-break."""
    return profiling.top_values(landed_rows(spark, tables_dir), "workclass", k=20)


TOP_WORKCLASS_COUNTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, workclass NULLS LAST) AS INTEGER) AS rank_no, workclass, n "
    "FROM (SELECT workclass, COUNT(*)::BIGINT AS n FROM census_rows GROUP BY 1) "
    "ORDER BY rank_no LIMIT 20"
)


def income_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw income spelling, its rows and the label it gets."""
    return profiling.label_audit(landed_rows(spark, tables_dir), "income")


INCOME_LABEL_AUDIT_SQL = (
    "SELECT income AS income_raw, COUNT(*)::BIGINT AS n_rows, "
    f"CASE WHEN {q.upper('income')} = '>50K' THEN 1 ELSE 0 END AS is_high_income FROM census_rows GROUP BY 1"
)


def missing_values_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and raw column: missing cells (NULL, ``?``, ``NA``) and their share."""
    return profiling.missing_by_group(landed_rows(spark, tables_dir), "node_id", ATTRIBUTE_CELLS)


MISSING_VALUES_BY_NODE_SQL = " UNION ALL ".join(
    f"SELECT node_id, '{c}' AS column_name, COUNT(*)::BIGINT AS n_rows, "
    f"(COUNT(*) FILTER (WHERE {c} IS NULL OR {q.trimmed(c)} IN ('?', 'NA')))::BIGINT AS n_missing, "
    f"(COUNT(*) FILTER (WHERE {c} IS NULL OR {q.trimmed(c)} IN ('?', 'NA')))::DOUBLE / COUNT(*) AS missing_share "
    "FROM census_rows GROUP BY node_id"
    for c in ATTRIBUTE_CELLS
)


def income_rate_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node: rows, high-income rows and their share."""
    return profiling.label_rate_by_group(features_with_node(spark, tables_dir), "node_id")


INCOME_RATE_BY_NODE_SQL = (
    f"WITH {q.features_cte()} SELECT node_id, COUNT(*)::BIGINT AS n_rows, "
    "(COUNT(*) FILTER (WHERE is_high_income = 1))::BIGINT AS n_high, "
    "(COUNT(*) FILTER (WHERE is_high_income = 1))::DOUBLE / COUNT(*) AS high_share FROM features GROUP BY 1"
)


def numeric_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, NULLs, mean, sample stddev, min and max of the numeric feature columns."""
    return profiling.numeric_summary(features_with_node(spark, tables_dir), NUMERIC_FEATURES)


NUMERIC_FEATURE_SUMMARY_SQL = f"WITH {q.features_cte()} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c})::BIGINT AS n_values, "
    f"(COUNT(*) FILTER (WHERE {c} IS NULL))::BIGINT AS n_null, AVG({c}::DOUBLE) AS mean, "
    f"STDDEV_SAMP({c}::DOUBLE) AS stddev, MIN({c})::DOUBLE AS min_value, MAX({c})::DOUBLE AS max_value "
    "FROM features"
    for c in NUMERIC_FEATURES
)


def cross_node_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons (row_id) landed by more than one node."""
    return profiling.multi_group_keys(landed_rows(spark, tables_dir), "row_id", "node_id")


CROSS_NODE_DUPLICATES_SQL = (
    "SELECT row_id, COUNT(DISTINCT node_id)::BIGINT AS n_nodes, list_sort(list_distinct(list(node_id))) AS nodes, "
    "COUNT(*)::BIGINT AS n_rows FROM census_rows GROUP BY row_id HAVING COUNT(DISTINCT node_id) >= 2"
)


def category_coverage_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and category column: values present, and values of the whole table absent."""
    return profiling.coverage_by_group(features_with_node(spark, tables_dir), "node_id", MODEL_CATEGORIES)


CATEGORY_COVERAGE_BY_NODE_SQL = (
    f"WITH {q.features_cte()}, long AS ("
    + " UNION ALL ".join(f"SELECT node_id, '{c}' AS column_name, {c} AS value FROM features" for c in MODEL_CATEGORIES)
    + "), per AS (SELECT node_id, column_name, COUNT(DISTINCT value) AS n_values FROM long GROUP BY 1, 2), "
    "tot AS (SELECT column_name, COUNT(DISTINCT value) AS n_table FROM long GROUP BY 1) "
    "SELECT node_id, column_name, n_values::BIGINT AS n_values, (n_table - n_values)::BIGINT AS n_absent "
    "FROM per JOIN tot USING (column_name)"
)


def approx_distinct_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct row_id per node and overall (HyperLogLog++, 1% relative standard deviation)."""
    return profiling.approx_distinct_by_group(landed_rows(spark, tables_dir), "row_id", "node_id")


def approx_category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cleaned values of each category column."""
    cleaned = cleaning.clean_rows(landed_rows(spark, tables_dir), keep=[])
    return profiling.approx_distinct_columns(cleaned, CATEGORY_CELLS)


def approx_numeric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of the six cleaned measures, rank error at most 1e-4, in one pass."""
    cleaned = cleaning.clean_rows(landed_rows(spark, tables_dir), keep=[])
    return profiling.approx_quantiles(cleaned, NUMERIC_CELLS, [0.25, 0.5, 0.75], accuracy=10_000)


def quarantine_unparseable_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty numeric cells that do not read as numbers, written to a quarantine table."""
    bad = profiling.unparseable_cells(landed_rows(spark, tables_dir), ["batch_id", "line_no"], NUMERIC_CELLS)
    path = work_dir(spark, tables_dir, "quarantine", "unparseable_cells")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


QUARANTINE_UNPARSEABLE_CELLS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT batch_id, line_no, '{c}' AS column_name, {c} AS raw_value FROM census_rows "
    f"WHERE {c} IS NOT NULL AND NOT {q.reads_number(c)}"
    for c in NUMERIC_CELLS
) + ")"


# Exact distinct row_id per node and overall: the values the estimate approximates.
EXACT_DISTINCT_PERSONS_SQL = (
    "SELECT node_id, COUNT(DISTINCT row_id)::BIGINT AS approx_persons FROM census_rows GROUP BY ROLLUP (node_id)"
)
