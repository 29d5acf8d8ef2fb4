"""Whitening of embeddings from exact integer covariances.

Entries become integers.  For each batch of vectors, the bits of one place in one
dimension are packed across the rows into 64-bit words.  The population count of
two such words joined by AND, weighted by the places, adds up to the exact sum of
products of two dimensions.  The sums are centred as integers, and only the
finished covariance is turned into floating point for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.storage import Scratch
from shardwise.llm.vectors import as_longs, is_usable, scaled, usual_width
from shardwise.session import read_table

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8

# Sums of products travel as parts of so many bits, which Spark can add up as longs.
_PART_BITS = 40
_PARTS = 4


@dataclass(frozen=True)
class Whitening:
    """Mean and leading components of the vectors a whitening was fitted on; entries are ``floor(scale * x) + shift``."""

    scale: int
    shift: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> np.ndarray:
        """Share of the total variance that each component has; 0 where nothing varies."""
        return self.variances / self.total_variance if self.total_variance else np.zeros(len(self.variances))


def bit_sliced_products(x: np.ndarray) -> np.ndarray:
    """Sum over the rows of x[i] * x[j], as Python integers, for dimensions i <= j; other places hold 0."""
    rows, width = x.shape
    low = x.min(axis=0)
    above = (x - low).astype(np.uint64)
    bits = max(1, int(above.max()).bit_length())
    planes = np.zeros((bits, width, -(-rows // 64)), np.uint64)
    for place in range(bits):
        packed = np.packbits((above >> np.uint64(place)) & np.uint64(1) != 0, axis=0)
        planes[place].view(np.uint8)[:, : len(packed)] = packed.T
    counts = np.zeros((2 * bits - 1, width, width), np.int64)
    for i in range(width):
        for place in range(bits):
            counts[place : place + bits, i, i:] += np.bitwise_count(planes[:, i:] & planes[place, i]).sum(axis=2, dtype=np.int64)
    weights = [1 << place for place in range(2 * bits - 1)]
    products = np.tensordot(np.array(weights, dtype=object), counts.astype(object), axes=1)
    sums = np.dot(np.array(weights[:bits], dtype=object), np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object))
    low = low.astype(object)
    return np.triu(products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low))


def _products(width: int, scale: int, shift: int):
    i, j = np.triu_indices(width + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = scaled(batch.column(0), width, scale) + shift
                # A last dimension of ones makes the row count and the sums part of the products.
                products = bit_sliced_products(np.column_stack([x, np.ones(len(x), np.int64)]))
                total = products if total is None else total + products
        if total is None:
            return
        for part in range(_PARTS):
            value = total[i, j] >> (part * _PART_BITS)
            if part < _PARTS - 1:
                value &= (1 << _PART_BITS) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(np.full(len(i), part, np.int32)),
                 pa.array(value.astype(np.int64))],
                names=["i", "j", "part", "value"],
            )

    return add_up


def fit_whitening(
    vectors: DataFrame, column: str, width: int, components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT
) -> Whitening | None:
    """Fit on every row of ``vectors``, whose ``column`` holds finite vectors of ``width`` entries; None without rows.

    The driver receives one sum for each pair of dimensions, however many rows there are.
    """
    sums = (
        vectors.select(column).mapInArrow(_products(width, scale, shift), "i int, j int, part int, value long")
        .groupBy("i", "j", "part").agg(F.sum("value").alias("value")).collect()
    )
    if not sums:
        return None
    products = np.zeros((width + 1, width + 1), dtype=object)
    for row in sums:
        products[row["i"], row["j"]] += row["value"] << (row["part"] * _PART_BITS)
    n, first = products[width, width], products[:width, width]
    scatter = n * products[:width, :width] - np.triu(np.outer(first, first))
    covariance = np.array((scatter + np.triu(scatter, 1).T) / (n * n), dtype=np.float64)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions.T[::-1][:components]
    # What rounding leaves of a direction in which nothing varies is no variance.
    variances = np.where(variances > width * np.finfo(float).eps * max(variances[0], 0), variances, 0.0)
    return Whitening(scale, shift, n, first, directions, variances, float(np.trace(covariance)))


def _whitened(fitted: Whitening, width: int):
    spread = np.sqrt(fitted.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(batch.column(1), width, fitted.scale) + fitted.shift
            # n times the distance from the mean is an integer, which 64 bits hold unless n or the entries are very large.
            kind = np.int64 if fitted.n * int(np.abs(x).max(initial=0)) < 2**62 else object
            centred = x.astype(kind) * fitted.n - fitted.sums.astype(kind)
            kind = np.int64 if width * int(np.abs(centred).max(initial=0)) ** 2 < 2**63 else object
            deviation = (centred.astype(kind) ** 2).sum(axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                scores = (centred / fitted.n).astype(np.float64) @ fitted.components.T / spread
            varies = np.broadcast_to(spread > 0, scores.shape)
            flat = pa.array(np.where(varies, scores, 0.0).ravel(), mask=~varies.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), as_longs(deviation), pa.FixedSizeListArray.from_arrays(flat, len(spread)).cast(pa.list_(pa.float64()))],
                names=["vec_id", "deviation", "whitened"],
            )

    return whiten


def whiten(vectors: DataFrame, column: str, width: int, fitted: Whitening) -> DataFrame:
    """Whitened coordinates of each vector.

    Returns vec_id, deviation (sum over the dimensions of (n * x - sum)^2, null if it needs more than 64 bits) and
    whitened, an array with one entry for each component; an entry is null where the fitted vectors don't vary.
    """
    return vectors.select("vec_id", column).mapInArrow(
        _whitened(fitted, width), "vec_id long, deviation long, whitened array<double>"
    )


def identity_error(whitened: DataFrame, fitted: Whitening) -> float | None:
    """Largest distance between the covariance of ``whitened`` and the identity; None where nothing varies."""
    used = np.flatnonzero(fitted.variances).tolist()
    if not used:
        return None
    entry = F.col("whitened")
    errors = [F.abs(F.covar_pop(entry[i], entry[j]) - float(i == j)) for i in used for j in used if i <= j]
    return whitened.agg(F.array_max(F.array(*errors)).alias("error")).first()["error"]


def whiten_embeddings(table: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whiten the vectors of ``table``: one row for each vector and component.

    Returns vec_id, component (from 1, by falling variance), n, deviation, whitened, explained and identity_error.
    Vectors that are null, hold a null or non-finite entry or one too large for a long, or are not as long as most
    are left out.
    Repeated rows count each time, and ids may be null.  Other columns are ignored.  Where nothing
    varies, as with a single vector, ``whitened`` is null and ``explained`` 0.  An empty table gives an
    empty result.
    """
    spark = table.sparkSession
    width = usual_width(table, column)
    vectors = table.where(is_usable(F.col(column), width, SCALE)).select("vec_id", column)
    fitted = fit_whitening(vectors, column, width, components) if width else None
    if fitted is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    rows = Scratch(spark).table(whiten(vectors, column, width, fitted), "whitened")
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained()])
    error = F.lit(identity_error(rows, fitted)).cast("double")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), error.alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``embeddings`` in coordinates that are uncorrelated and equally spread."""
    return whiten_embeddings(read_table(spark, tables_dir, "embeddings"))
