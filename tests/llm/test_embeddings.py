"""Whitening and clustering of embeddings against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardwise.llm import centroid_clustering, embedding_whitening

# "n", "cluster" and "component" are names that the operators use inside.
SCHEMA = "vec_id long, embedding array<float>, n int, cluster string, component int"


def rows_of(vectors, start=0):
    return [(start + i, [float(x) for x in vector], 1, "x", None) for i, vector in enumerate(vectors)]


@pytest.fixture(scope="module")
def vectors():
    generator = np.random.default_rng(5)
    centres = generator.normal(size=(6, 5))
    return (centres[generator.integers(0, 6, 300)] + 0.2 * generator.normal(size=(300, 5))).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    """Usable vectors, the first one twice, one without an id, and six that can't be used."""
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0]]
    rows = rows_of(vectors) + rows_of(vectors[:1]) + [(None, [0.5] * 5, None, None, None)]
    return spark.createDataFrame(rows + [(900 + i, vector, 1, "x", 2) for i, vector in enumerate(bad)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def usable(vectors):
    return np.vstack([vectors, vectors[:1], np.full((1, 5), 0.5, np.float32)]).astype(float)


@pytest.mark.parametrize("size", [1, 1000, 2**40])
def test_bit_sliced_products_are_exact(size):
    x = np.random.default_rng(size).integers(-size, size + 1, (130, 4))
    wide = x.astype(object)
    assert (embedding_whitening.bit_sliced_products(x) == np.triu(wide.T @ wide)).all()


def test_whitened_embeddings(table, usable):
    x = np.floor(usable * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    found = embedding_whitening.whiten_embeddings(table).toPandas()
    assert len(found) == n * 5 and (found.n == n).all() and found.identity_error.max() < 1e-9
    assert sorted(found[found.component == 1].deviation) == sorted(((n * x - sums) ** 2).sum(axis=1))
    for place in range(5):
        mine = found[found.component == place + 1]
        wanted = (x - sums / n) @ directions[:, -1 - place] / np.sqrt(variances[-1 - place])
        got = mine.whitened.to_numpy()
        assert min(np.abs(np.sort(got) - np.sort(sign * wanted)).max() for sign in (1, -1)) < 1e-9
        assert np.allclose(mine.explained, variances[-1 - place] / variances.sum())


def test_whitening_without_variance_or_rows(spark, table):
    single = embedding_whitening.whiten_embeddings(spark.createDataFrame([(1, [0.5, 2.0], 1, "x", 1)] * 2, SCHEMA)).collect()
    assert len(single) == 4 and {(r["deviation"], r["whitened"], r["explained"]) for r in single} == {(0, None, 0.0)}
    assert embedding_whitening.whiten_embeddings(table.where("false")).count() == 0
    assert embedding_whitening.whiten_embeddings(table.where("embedding is null")).count() == 0


def test_whitening_of_very_large_entries(spark):
    rows = [(i, [x, 1.0], 1, "x", 1) for i, x in enumerate([1e14, -1e14, 3.0])]
    found = embedding_whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).where("component = 1").collect()
    assert len(found) == 3 and all(r["deviation"] is None for r in found if r["vec_id"] < 2)


def brute_force(x, ids, clusters, rounds):
    order = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), tuple(v)) for i, v in zip(ids, x) if i is not None)
    centroids = np.array([v for _, v in order[:clusters]])
    for _ in range(rounds):
        nearest = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for k in range(clusters):
            if (nearest == k).any():
                centroids[k] = x[nearest == k].sum(axis=0) // (nearest == k).sum()
    distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    return centroids, distances.argmin(axis=1), distances.min(axis=1)


def test_clusters(table, usable):
    x = np.floor(usable * 256).astype(np.int64)
    ids = [*range(300), 0, None]
    centroids, cluster, distance = brute_force(x, ids, 12, 5)
    found, final = centroid_clustering.cluster_vectors(table, width=5, clusters=12)
    assert (final == centroids).all()
    key = lambda row: (row[0] is None, row)
    got = [(r["vec_id"], r["cluster"], r["distance"]) for r in found.collect()]
    assert sorted(got, key=key) == sorted(zip(ids, cluster.tolist(), distance.tolist()), key=key)


def test_clusters_of_few_far_or_no_vectors(spark, table):
    few = spark.createDataFrame(rows_of([[1e13, 0.0], [-1e13, 0.0], [1.0, 1.0], [1.0, 1.0]]), SCHEMA)
    found, centroids = centroid_clustering.cluster_vectors(few, width=2)
    assert {r["distance"] for r in found.collect()} == {0} and len(centroids) == 4
    found, _ = centroid_clustering.cluster_vectors(few, width=2, clusters=1)
    assert [r["distance"] is None for r in found.orderBy("vec_id").collect()] == [True, True, False, False]
    found, centroids = centroid_clustering.cluster_vectors(table.where("false"))
    assert found.count() == 0 and len(centroids) == 0


def test_bounds_are_never_loosened_too_little():
    """The gain allowed for is at least the gain of every vector, and on the whole less than the full drift."""
    generator, shares = np.random.default_rng(3), []
    for _ in range(300):
        width, clusters = generator.integers(2, 5), generator.integers(2, 6)
        old = generator.integers(-1000, 1000, (clusters, width))
        new = old + np.floor(generator.normal(size=old.shape) * 10 ** generator.uniform(0, 3)).astype(int)
        x = generator.integers(-1500, 1500, (300, width))
        cluster, distance, _ = centroid_clustering.assign(x, old, None, None)
        radius = np.array([np.sqrt(distance[cluster == k].max(initial=0)) for k in range(clusters)])
        allowed = centroid_clustering.loosening(old, new, radius)
        gain = np.sqrt(centroid_clustering.squared_distances(x, old)) - np.sqrt(centroid_clustering.squared_distances(x, new))
        gain[np.arange(len(x)), cluster] = -np.inf
        assert (gain.max(axis=1) <= allowed[cluster] + 1e-6).all()
        shares.append(allowed.mean() / np.linalg.norm(new - old, axis=1).max())
    assert np.mean(shares) < 0.9


def test_jobs_read_the_whole_table(spark, small_dir):
    usable = spark.read.parquet(f"{small_dir}/embeddings.parquet").where(F.size("embedding") == 64).count()
    whitened = embedding_whitening.whitened_embeddings(spark, small_dir)
    assert whitened.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whitened.count() == 8 * usable
    clusters = centroid_clustering.embedding_clusters(spark, small_dir).toPandas()
    assert len(clusters) == usable and (clusters.inertia == clusters.distance.sum()).all()
    assert (clusters.groupby("cluster").distance.sum() == clusters.groupby("cluster").cluster_inertia.first()).all()
    assert clusters.groupby("cluster").centroid_sha256.nunique().max() == 1
