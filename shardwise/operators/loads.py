"""Load manifests: which load of each shard file is current, and load-level checks.

The load manifest (``shard_batches``) has one row per load, about one per
2,500 landed rows, so it is a dimension table: windows over it are cheap, and
it is broadcast to the landed rows only when its size is proven small.
Landed rows are always pre-aggregated per load before meeting the manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardwise.columns import ATTRIBUTE_CELLS, EXPECTED_HEADER
from shardwise.session import sized_broadcast


def current_loads(batches: DataFrame) -> DataFrame:
    """The current load of every shard file: greatest loaded_at, ties to the greater batch_id.

    Returns ``shard_file, batch_id, node_id, loaded_at, extracted_at``.
    """
    latest = Window.partitionBy("shard_file").orderBy(F.col("loaded_at").desc(), F.col("batch_id").desc())
    return (
        batches.withColumn("__rank", F.row_number().over(latest))
        .where(F.col("__rank") == 1)
        .select("shard_file", "batch_id", "node_id", "loaded_at", "extracted_at")
    )


def lines_per_batch(rows: DataFrame) -> DataFrame:
    """Per batch: node, rows, distinct lines, first and last line.

    Two aggregation levels: lines first (which spreads a huge batch over many
    tasks), then batches, each combined map-side.
    """
    per_line = rows.groupBy("batch_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.min("node_id").alias("node_id")
    )
    return per_line.groupBy("batch_id").agg(
        F.min("node_id").alias("node_id"),
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def orphan_rows(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Landed rows whose batch_id has no row in the load manifest."""
    known = sized_broadcast(batches.select("batch_id").distinct())
    return rows.join(known, "batch_id", "left_anti")


def orphan_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Per orphan batch: its node, rows, distinct lines, first and last line."""
    return lines_per_batch(orphan_rows(rows, batches))


def current_rows(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of the current load of each shard file, one per (shard_file, line_no).

    Rows of earlier loads and of unknown loads are left out; a line landed
    twice in its load appears once (copies are identical in every column, and
    the de-duplication is combined map-side, so a hot group of copies never
    reaches one task whole).
    """
    return rows_of_loads(rows, current_loads(batches))


def rows_of_loads(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of the ``chosen`` loads (batch_id, shard_file), each line once."""
    joined = rows.join(sized_broadcast(chosen.select("batch_id", "shard_file")), "batch_id", "inner")
    return joined.dropDuplicates(["batch_id", "line_no"]).select(
        "row_id", "node_id", "batch_id", "shard_file", "line_no", *ATTRIBUTE_CELLS
    )


def load_sequence(batches: DataFrame) -> DataFrame:
    """The loads of each shard file that were ever current, numbered, with the time the next one replaced them.

    Of loads with the same ``loaded_at`` only the greatest batch_id counts.
    Returns ``shard_file, batch_id, loaded_at, replaced_at, load_no``.
    """
    arrival = Window.partitionBy("shard_file").orderBy("loaded_at")
    return batches.groupBy("shard_file", "loaded_at").agg(F.max("batch_id").alias("batch_id")).select(
        "shard_file", "batch_id", "loaded_at",
        F.lead("loaded_at").over(arrival).alias("replaced_at"),
        F.row_number().over(arrival).alias("load_no"),
    )


def line_versions(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per version of each line of a shard file, with the time it was current.

    A version lasts over consecutive loads that hold the line with the same row_id, node_id and cells,
    NULL equal to NULL.  It ends where a load changes the line or lacks it.
    """
    sequence = load_sequence(batches)
    content = ["row_id", "node_id", *ATTRIBUTE_CELLS]
    landed = rows_of_loads(rows, sequence).join(sized_broadcast(sequence.drop("shard_file")), "batch_id")
    line = ["shard_file", "line_no"]
    order = Window.partitionBy(*line).orderBy("load_no")
    held = F.struct((F.col("load_no") - 1).alias("load_no"), *content)
    before = F.lag(F.struct("load_no", *content)).over(order)
    marked = landed.withColumn("opens", (~held.eqNullSafe(before)).cast("int"))
    versions = marked.withColumn("version", F.sum("opens").over(order)).groupBy(*line, "version").agg(
        F.min_by(F.struct("loaded_at", "batch_id", *content), "load_no").alias("first"),
        F.max(F.struct("load_no", "replaced_at")).alias("last"),
    )
    return versions.select(
        *line, F.col("first.loaded_at").alias("valid_from"), F.col("last.replaced_at").alias("valid_to"),
        "first.batch_id", *[f"first.{c}" for c in content],
    )


def _normalized(name):
    return F.replace(name, F.lit("_"), F.lit("."))


def header_checks(batches: DataFrame, expected: Sequence[str] = EXPECTED_HEADER) -> DataFrame:
    """Per load: is the header known, which expected names are missing, which are unexpected, is the order kept."""
    exp = F.array(*[F.lit(e) for e in expected])
    header = F.col("header")
    norm = F.transform(header, _normalized)
    missing = F.when(
        header.isNull(), F.array().cast("array<string>")
    ).otherwise(F.filter(exp, lambda e: ~F.array_contains(norm, e)))
    unexpected = F.when(header.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(header, lambda h: ~F.array_contains(exp, _normalized(h)))
    )
    positions = F.transform(F.filter(norm, lambda h: F.array_contains(exp, h)), lambda h: F.array_position(exp, h))
    same_order = F.when(header.isNull(), F.lit(False)).otherwise(positions == F.array_sort(positions))
    out = batches.select(
        "batch_id",
        header.isNotNull().alias("header_known"),
        missing.alias("missing_columns"),
        unexpected.alias("unexpected_columns"),
        same_order.alias("same_order"),
    )
    return out.withColumn(
        "ok",
        F.col("header_known")
        & (F.size("missing_columns") == 0)
        & (F.size("unexpected_columns") == 0)
        & F.col("same_order"),
    )


def load_counts(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Per load: declared lines against landed rows and distinct lines, with a status."""
    landed = lines_per_batch(rows).select(
        "batch_id", F.col("n_rows").alias("landed_rows"), "distinct_lines"
    )
    joined = batches.select("batch_id", "shard_file", "declared_rows").join(landed, "batch_id", "left")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("long")
    distinct_lines = F.coalesce("distinct_lines", F.lit(0)).cast("long")
    declared = F.col("declared_rows")
    status = (
        F.when(declared.isNull(), "undeclared")
        .when(distinct_lines < declared, "truncated")
        .when(distinct_lines > declared, "excess")
        .otherwise("ok")
    )
    return joined.select(
        "batch_id",
        "shard_file",
        "declared_rows",
        landed_rows.alias("landed_rows"),
        distinct_lines.alias("distinct_lines"),
        (landed_rows - distinct_lines).alias("repeated_rows"),
        status.alias("status"),
    )


def checked_loads(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Per load: its problems, whether it passed, and whether it is its file's newest extract that did.

    A load has the problem ``header`` if columns are missing or unexpected, and ``truncated`` or ``excess``
    if it landed fewer or more lines than declared.  What isn't recorded is no problem.
    """
    headers = header_checks(batches).select(
        "batch_id", ((F.size("missing_columns") > 0) | (F.size("unexpected_columns") > 0)).alias("bad_header")
    )
    counts = load_counts(rows, batches).select("batch_id", "distinct_lines", "status")
    problems = F.array_compact(F.array(
        F.when(F.col("bad_header"), F.lit("header")), F.when(F.col("status").isin("truncated", "excess"), F.col("status"))
    ))
    checked = batches.join(headers, "batch_id").join(counts, "batch_id").withColumn("problems", problems)
    checked = checked.withColumn("passed", F.size("problems") == 0)
    newest = Window.partitionBy("shard_file", "passed").orderBy(F.desc("extracted_at"), F.desc("batch_id"))
    merged = F.col("passed") & (F.row_number().over(newest) == 1)
    return checked.withColumn("merged", merged).select(
        "batch_id", "shard_file", "problems", "passed", "merged",
        F.when(F.col("merged"), F.col("distinct_lines")).otherwise(0).cast("long").alias("merged_rows"),
    )


def late_loads(batches: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Loads delayed beyond ``max_delay_hours`` or carrying an older extract than an earlier load of the file."""
    arrival = (
        Window.partitionBy("shard_file")
        .orderBy("loaded_at", "batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    delay = (F.unix_micros("loaded_at") - F.unix_micros("extracted_at")).cast("double") / F.lit(3_600_000_000.0)
    flagged = batches.select(
        "batch_id",
        "shard_file",
        "node_id",
        "extracted_at",
        "loaded_at",
        delay.alias("delay_hours"),
        F.coalesce(F.max("extracted_at").over(arrival) > F.col("extracted_at"), F.lit(False)).alias("stale"),
    )
    return flagged.where((F.col("delay_hours") > max_delay_hours) | F.col("stale"))


def node_summary(nodes: DataFrame, batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Per registered node: loads, files, landed rows, current rows and latest load time."""
    loads = batches.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count_distinct("shard_file").alias("n_files"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    landed = rows.groupBy("node_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    current = current_loads(batches).select("batch_id", F.col("node_id").alias("load_node"))
    lines = lines_per_batch(rows).select("batch_id", F.col("distinct_lines").alias("lines"))
    current_lines = (
        lines.join(sized_broadcast(current), "batch_id", "inner")
        .groupBy("load_node")
        .agg(F.sum("lines").alias("current_rows"))
        .withColumnRenamed("load_node", "node_id")
    )
    out = nodes.select("node_id", "role").join(loads, "node_id", "left").join(landed, "node_id", "left").join(
        current_lines, "node_id", "left"
    )
    return out.select(
        "node_id",
        "role",
        F.coalesce("n_loads", F.lit(0)).cast("long").alias("n_loads"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
        F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows"),
        "last_loaded_at",
    )
