"""Centroid clustering that skips distances by geometry.

Every vector keeps a lower bound on its distance to all centroids but its own.
When centroids move, the bound must be loosened.  The usual amount is the full
drift of the centroid that moved most.  Here the vectors of a cluster are
enclosed in a sphere, and for each other centroid the plane through the sphere's
centre and that centroid's old and new places tells how much nearer it can have
come to any point of the sphere: seen from the midpoint of its way, a point at an
angle t to the direction of travel gains at most drift * cos(t).  Only vectors
whose bound no longer settles their centroid are compared with all centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.storage import Scratch
from shardwise.llm.vectors import EXACT, as_longs, is_usable, scaled
from shardwise.session import read_table

WIDTH = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2

# Bounds are kept this much, relatively, on the safe side of rounding.
_SLACK = 1e-9



def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    reach = int(np.abs(x).max(initial=0)) + int(np.abs(centroids).max(initial=0))
    if x.shape[1] * reach * reach < EXACT:
        x, centroids = x.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(1)).astype(np.int64)
    x, centroids = x.astype(object), centroids.astype(object)
    return np.column_stack([((x - centroid) ** 2).sum(axis=1) for centroid in centroids])


def own_distances(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to the centroid of its cluster."""
    reach = int(np.abs(x).max(initial=0)) + int(np.abs(centroids).max(initial=0))
    kind = np.int64 if x.shape[1] * reach * reach < 2**63 else object
    return ((x.astype(kind) - centroids.astype(kind)[cluster]) ** 2).sum(axis=1)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    ``radius`` is the largest distance of a cluster's vectors to its old centroid.  From the midpoint of another
    centroid's way, the cluster's vectors appear within some angle of the cluster's old centroid.  The sphere
    limits that angle if it doesn't hold the midpoint.  That the vectors were nearer to their own centroid than to
    the other one limits it for wide spheres too: the limits on a vector's distance from the midpoint that follow
    from the sphere and from the nearer centroid meet at ``radius - drift / 2``, where the angle is widest.
    """
    old, new, radius = old.astype(np.float64), new.astype(np.float64), radius[:, None]
    way = new - old
    drift = np.linalg.norm(way, axis=1)
    middle = (old + new) / 2
    sight = old[:, None] - middle[None]
    far = np.linalg.norm(sight, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        # A centroid that moved across the cluster's own one can have come nearer by its full drift.
        angle = np.nan_to_num(np.arccos(np.clip((sight * way).sum(axis=2) / (far * drift), -1, 1)))
        sphere = np.where(far > radius, np.arcsin(np.clip(radius / far, 0, 1)), np.pi)
        meet = radius - drift / 2
        nearer_own = np.arccos(np.clip(((far**2 - drift**2 / 4) / meet - drift) / (2 * far), -1, 1))
    applies = (far > drift / 2) & (meet > 0) & (meet**2 >= far**2 - radius**2)
    spread = np.where(applies, np.minimum(sphere, nearer_own), sphere)
    gain = np.where(drift > 0, drift * np.clip(np.cos(np.maximum(angle - spread, 0)), 0, 1), 0) + drift * _SLACK
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1)


def assign(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray | None, bound: np.ndarray | None):
    """Nearest centroid of each vector (of equally near ones the first), squared distance to it, and the bound on the rest."""
    if cluster is None:
        cluster, bound = np.zeros(len(x), np.int32), np.full(len(x), -np.inf)
    distance = own_distances(x, centroids, cluster)
    unsure = np.flatnonzero(np.sqrt(distance.astype(np.float64)) * (1 + _SLACK) >= bound)
    if len(unsure):
        every = squared_distances(x[unsure], centroids)
        nearest = every.argmin(axis=1)
        at = np.arange(len(unsure))
        if every.dtype != distance.dtype:
            distance = distance.astype(object)
        cluster, bound = cluster.copy(), bound.copy()
        cluster[unsure], distance[unsure] = nearest, every[at, nearest]
        rest = every.astype(np.float64)
        rest[at, nearest] = np.inf
        bound[unsure] = np.sqrt(rest.min(axis=1)) * (1 - _SLACK)
    return cluster, distance, bound


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def _assigned(width: int, scale: int, centroids: np.ndarray, looser: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0), batch.column(1)
            if looser is None:
                x = scaled(vectors, width, scale)
                vectors = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(x) + 1, dtype=np.int32) * width), pa.array(x.ravel().astype(np.int64))
                )
                cluster = bound = None
            else:
                x, cluster = _matrix(vectors, width), batch.column(2).to_numpy()
                bound = batch.column(3).to_numpy() - looser[cluster]
            cluster, distance, bound = assign(x, centroids, cluster, bound)
            yield pa.RecordBatch.from_arrays(
                [ids, vectors, pa.array(cluster.astype(np.int32)), as_longs(distance), pa.array(bound)],
                names=["vec_id", "vector", "cluster", "distance", "bound"],
            )

    return run


def first_centroids(vectors: DataFrame, column: str, width: int, scale: int, clusters: int, seed: int) -> np.ndarray:
    """Scaled vectors with the smallest SHA-256 of ``seed:vec_id``, in that order; ids that are null come last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(column).orderBy(drawn.asc_nulls_last(), column).limit(clusters).collect()
    return scaled(pa.array([row[column] for row in rows], pa.list_(pa.float64())), width, scale)


def moved_centroids(state: DataFrame, centroids: np.ndarray, number: str) -> tuple[np.ndarray, np.ndarray]:
    """Floor of each cluster's mean, and the largest distance of its vectors to the old centroid; empty clusters stay."""
    width = centroids.shape[1]
    sums = [F.sum(F.col("vector")[place].cast(number)).alias(f"sum{place}") for place in range(width)]
    # A distance too large for a long makes the sphere boundless.
    farthest = F.max(F.coalesce(F.sqrt("distance"), F.lit(float("inf")))).alias("farthest")
    moved, radius = centroids.astype(object), np.zeros(len(centroids))
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), farthest, *sums).collect():
        moved[row["cluster"]] = [int(row[f"sum{place}"]) // row["n"] for place in range(width)]
        radius[row["cluster"]] = row["farthest"] * (1 + _SLACK)
    return moved.astype(np.int64), radius


def cluster_vectors(
    table: DataFrame, column: str = "embedding", width: int = WIDTH, clusters: int = CLUSTERS, rounds: int = ROUNDS,
    scale: int = SCALE, seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to the nearest of ``clusters`` centroids, which move to their means ``rounds`` times.

    Entries become the integers ``floor(scale * entry)``, and all distances and means are exact, so the result
    depends neither on partitions nor on retries.  Returns a DataFrame of vec_id, cluster and distance (squared;
    null if it needs more than 64 bits) and the centroids of the last assignment.  Vectors that are null, not
    ``width`` long, or hold a null or non-finite entry or one too large for a long are left out.  Repeated rows
    count each time, ids may be null, and with fewer vectors than ``clusters`` each is a centroid.  An empty
    table gives an empty result without centroids.
    """
    scratch = Scratch(table.sparkSession)
    vectors = table.where(is_usable(F.col(column), width, scale)).select("vec_id", column)
    centroids = first_centroids(vectors, column, width, scale, clusters, seed)
    schema = "vec_id long, vector array<long>, cluster int, distance long, bound double"
    if not len(centroids):
        return table.sparkSession.createDataFrame([], schema).select("vec_id", "cluster", "distance"), centroids
    state = scratch.table(vectors.mapInArrow(_assigned(width, scale, centroids, None), schema), "round0")
    entry = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    size = state.agg(F.count("*").alias("n"), F.max(entry).alias("largest")).first()
    number = "long" if size["n"] * size["largest"] < 2**63 else "decimal(38,0)"
    for done in range(1, rounds + 1):
        moved, radius = moved_centroids(state, centroids, number)
        step = _assigned(width, scale, moved, loosening(centroids, moved, radius))
        last, centroids = state, moved
        state = scratch.table(last.select("vec_id", "vector", "cluster", "bound").mapInArrow(step, schema), f"round{done}")
        scratch.drop(last)
    return state.select("vec_id", "cluster", "distance"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, its squared distance, and how tight the clusters are."""
    assigned, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    tightness = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    each = [row["cluster_inertia"] for row in tightness]
    total = None if None in each or sum(each) >= 2**63 else sum(each)
    clusters = spark.createDataFrame(
        [(row["cluster"], row["cluster_inertia"], total,
          hashlib.sha256(",".join(map(str, centroids[row["cluster"]].tolist())).encode()).hexdigest()) for row in tightness],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
