"""Profiling operators: counts, extremes, missing cells, sketches and summaries.

Every operator is one aggregation (partial aggregation map-side, then a
shuffle of at most one row per group and map task), so a hot group costs no
more than any other.  Long outputs are produced by ``unpivot`` of one wide
aggregate row rather than by one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardwise.functions.cells import income_label, is_missing, reads_as_number
from shardwise.session import sized_broadcast


def row_count(df: DataFrame, by: Sequence[str] = (), out: str = "n_rows") -> DataFrame:
    """Rows of the table, or of each group of ``by``."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(out))


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: position, name and Spark type."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def group_max(df: DataFrame, keys: Sequence[str], value: Column, out: str) -> DataFrame:
    """Largest ``value`` per group of ``keys``; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.max(value).alias(out))


def value_counts(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Rows per value of ``col``, most frequent first, ties by value, NULL last."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias(out))
        .orderBy(F.col(out).desc(), F.col(col).asc_nulls_last())
    )


def top_values(df: DataFrame, col: str, k: int = 20, out: str = "n", rank: str = "rank_no") -> DataFrame:
    """The ``k`` most frequent values of ``col`` with a total tie-break and a 1-based rank."""
    order = [F.col(out).desc(), F.col(col).asc_nulls_last()]
    top = df.groupBy(col).agg(F.count(F.lit(1)).alias(out)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank), col, out).orderBy(rank)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row with the number of NULLs in every column, as BIGINT."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])


def missing_by_group(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Per group and column: rows, missing cells (NULL, ``?`` or ``NA``) and their share."""
    wide = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_missing(c)).alias(c) for c in cols],
    )
    long = wide.unpivot([group, "n_rows"], list(cols), "column_name", "n_missing")
    return long.select(
        group,
        "column_name",
        "n_rows",
        F.col("n_missing").cast("long").alias("n_missing"),
        (F.col("n_missing") / F.col("n_rows")).cast("double").alias("missing_share"),
    )


def label_rate_by_group(df: DataFrame, group: str, label: str = "is_high_income") -> DataFrame:
    """Per group: rows, rows with label 1, and their share."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 1).cast("long").alias("n_high"),
    ).withColumn("high_share", (F.col("n_high") / F.col("n_rows")).cast("double"))


def label_audit(df: DataFrame, col: str = "income") -> DataFrame:
    """Each raw spelling of the label cell, its row count and the label it receives."""
    return df.groupBy(F.col(col).alias(f"{col}_raw")).agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "is_high_income", income_label(f"{col}_raw")
    )


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: non-NULL and NULL counts, mean, sample stddev, min and max."""
    stats = ("n_values", "n_null", "mean", "stddev", "min_value", "max_value")
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n_values"),
            F.count_if(x.isNull()).cast("long").alias(f"{c}__n_null"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min_value"),
            F.max(x).alias(f"{c}__max_value"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{s}").alias(s) for s in stats])
        for c in cols
    ]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def multi_group_keys(df: DataFrame, key: str, group: str, out_nodes: str = "nodes") -> DataFrame:
    """Keys seen in more than one group: group count, sorted groups and row count.

    The per-key set holds at most one entry per distinct group and is
    combined map-side, so a key repeated across a third of the rows is cheap.
    """
    per_key = df.groupBy(key).agg(
        F.array_sort(F.collect_set(group)).alias(out_nodes),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per_key.select(key, F.size(out_nodes).cast("long").alias("n_nodes"), out_nodes, "n_rows").where(
        F.col("n_nodes") >= 2
    )


def coverage_by_group(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Per group and column: distinct non-NULL values present, and values of the whole table absent."""
    long = df.select(group, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [group], list(cols), "column_name", "value"
    )
    present = long.where(F.col("value").isNotNull()).select(group, "column_name", "value").distinct()
    per_group = present.groupBy(group, "column_name").agg(F.count(F.lit(1)).alias("n_values"))
    per_column = present.select("column_name", "value").distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_table")
    )
    groups = df.select(group).distinct().select(
        group, F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name")
    )
    return (
        groups.join(per_group, [group, "column_name"], "left")
        .join(F.broadcast(per_column), ["column_name"], "left")
        .select(
            group,
            "column_name",
            F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
            (F.coalesce("n_table", F.lit(0)) - F.coalesce("n_values", F.lit(0))).cast("long").alias("n_absent"),
        )
    )


def approx_distinct_by_group(df: DataFrame, key: str, group: str, rsd: float = 0.01,
                             out: str = "approx_persons") -> DataFrame:
    """HyperLogLog++ distinct count of ``key`` per group, plus a NULL-group row for the whole table."""
    return df.rollup(group).agg(F.approx_count_distinct(key, rsd).cast("long").alias(out))


def approx_distinct_columns(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of the non-NULL values of each column."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).cast("long").alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "approx_distinct")


def approx_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float], accuracy: int = 10_000,
                     out_type: str = "int") -> DataFrame:
    """Approximate quantiles of several columns in one pass (rank error about 1/accuracy); NULL where a column has no value."""
    wide = df.agg(
        *[F.percentile_approx(c, list(qs), accuracy).alias(c) for c in cols]
    )
    points = [
        F.struct(F.lit(c).alias("column_name"), F.lit(float(q)).alias("q"),
                 F.get(F.col(c), F.lit(i)).cast(out_type).alias("quantile_value"))
        for c in cols for i, q in enumerate(qs)
    ]
    return wide.select(F.inline(F.array(*points)))


def unparseable_cells(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Non-NULL numeric cells that do not read as numbers, one row per key and column."""
    long = df.select(*keys, *cols).unpivot(list(keys), list(cols), "column_name", "raw_value")
    bad = long.where(F.col("raw_value").isNotNull() & ~reads_as_number("raw_value"))
    return bad.dropDuplicates([*keys, "column_name"])


def category_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and value (NULL a value): row count and share of all rows."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "category_value"
    )
    counts = long.groupBy("column_name", "category_value").agg(F.count(F.lit(1)).alias("n"))
    totals = sized_broadcast(counts.groupBy("column_name").agg(F.sum("n").alias("total")), 10_000)
    return counts.join(totals, "column_name").select(
        "column_name", "category_value", "n", (F.col("n") / F.col("total")).alias("share")
    )


def shard_balance(shards: DataFrame, categorical: Sequence[str], label: str) -> DataFrame:
    """Per shard: rows, share of all rows, label rate, and how many (column, value) categories it holds.

    Category coverage is one grouped aggregation over the exploded
    (shard, column, value) form, combined map-side; its size is set by the
    number of distinct categories, not by the rows.
    """
    per_shard = shards.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col(label).cast("double")).alias("label_rate")
    )
    pairs = (
        shards.select("shard", *[F.col(c).cast("string").alias(c) for c in categorical])
        .unpivot(["shard"], list(categorical), "column_name", "category_value")
        .where(F.col("category_value").isNotNull())
        .groupBy("shard", "column_name", "category_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    seen = pairs.groupBy("shard").agg(F.count(F.lit(1)).alias("categories_seen"))
    # Two scalars: the number of distinct categories overall and the number of rows overall.
    categories_total = pairs.select("column_name", "category_value").distinct().count()
    total_rows = shards.count()
    return per_shard.join(seen, "shard", "left").select(
        "shard",
        "n_rows",
        (F.col("n_rows") / F.lit(float(total_rows))).alias("row_share"),
        "label_rate",
        F.coalesce("categories_seen", F.lit(0)).cast("long").alias("categories_seen"),
        F.lit(categories_total).cast("long").alias("categories_total"),
    )
