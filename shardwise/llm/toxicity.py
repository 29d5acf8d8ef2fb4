"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelling never seen in training still shares most of its parts.  The mean
over a passage of words goes through a linear softmax; vectors and softmax are
trained together.  A document scores as its most toxic passage does, because a
few insults in a long text would vanish in the mean of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.storage import Scratch
from shardwise.llm.words import NOT_ALPHANUMERIC, Words, mix, ranges, rolling, slices, text_buffer, word_bytes
from shardwise.session import read_table

PASSAGE_WORDS = 40
GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
# The model is fitted on at most this many labelled documents of each class.
FIT_ROWS_PER_CLASS = 2500
# Its passages are drawn from all over each text until they fill this many bytes.
FIT_BYTES_PER_ROW = 10_000
# One pass over the passages takes at most this many clean ones, or twice as many as toxic ones if that is more.
FIT_CLEAN_PASSAGES = 20_000
THRESHOLD = 0.3
# Small samples are gone over again until each pass makes about this many steps.
LEAST_STEPS = 200

# The fit runs on Spark's driver, so it takes little memory at a time: bytes of text, and distinct words.
_FIT_SLICE_BYTES = 1 << 18
_FIT_SLICE_WORDS = 10_000

_TABLE = word_bytes(NOT_ALPHANUMERIC)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_EDGE = np.uint64(0x1F)


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's character n-grams, end to end, and the number of each word's n-grams.

    Words are marked with an edge on both sides, so the shortest has one n-gram.
    """
    sizes = ends - starts + 2
    heads = np.cumsum(sizes) - sizes
    letters = np.full(int(sizes.sum()), _EDGE)
    inner = ranges(heads + 1, sizes - 2)
    letters[inner] = data[ranges(starts, ends - starts)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found, owners = [], []
    for k in GRAM_SIZES:
        grams = rolling(letters, k)
        within = np.flatnonzero(owner[: len(grams)] == owner[k - 1 : k - 1 + len(grams)])
        found.append((grams[within] + np.uint64(k)) % np.uint64(BUCKETS))
        owners.append(owner[within])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.bincount(owners, minlength=len(sizes))


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence of each distinct word, and for each word the place of its own there."""
    _, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    return sample, which


@dataclass
class ToxicityModel:
    """What scoring needs of a fitted model: one weight per n-gram bucket, and the calibration of passage sums."""

    weights: np.ndarray
    scale: float = 1.0
    bias: float = 0.0

    def passages(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The highest passage mean of each text; NaN for a text without words."""
        out = np.full(len(offsets) - 1, np.nan)
        if not len(data):
            return out
        words = Words.of_many(_LOWER[data], offsets, _TABLE)
        if not len(words.starts):
            return out
        sample, which = _distinct(words)
        grams, counts = subwords(_LOWER[data], words.starts[sample], words.ends[sample])
        per_word = np.add.reduceat(self.weights[grams], np.cumsum(counts) - counts) / counts
        sums = np.append(0, np.cumsum(per_word[which], dtype=np.float64))
        n = np.diff(words.first)
        places = np.maximum(1, n - PASSAGE_WORDS + 1)
        full = np.flatnonzero(n)
        starts = ranges(words.first[:-1][full], places[full])
        width = np.repeat(np.minimum(n[full], PASSAGE_WORDS), places[full])
        means = (sums[starts + width] - sums[starts]) / width
        out[full] = np.maximum.reduceat(means, np.cumsum(places[full]) - places[full])
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How likely each text is toxic; 0 for a text without words."""
        return np.nan_to_num(1 / (1 + np.exp(-np.clip(self.scale * self.passages(data, offsets) + self.bias, -30, 30))))


@dataclass
class _Passages:
    """Passages ready for training: where their words are, and the n-grams of each distinct word."""

    target: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    which: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, passages: pa.Array, target: np.ndarray) -> _Passages:
        data, offsets = text_buffer(passages)
        words = Words.of_many(data, offsets, _TABLE, _FIT_SLICE_BYTES)
        sample, which = _distinct(words)
        parts = []
        for at in range(0, len(sample), _FIT_SLICE_WORDS):
            some = sample[at : at + _FIT_SLICE_WORDS]
            grams, counts = subwords(data, words.starts[some], words.ends[some])
            parts.append((grams.astype(np.int32), counts))
        grams, counts = map(np.concatenate, zip(*parts))
        return cls(target, words.first[:-1], np.diff(words.first), which.astype(np.int32), grams, counts)


class _Training:
    """N-gram vectors and the softmax over their means, trained together by AdaGrad."""

    def __init__(self, most_clean: int, seed: int = 0) -> None:
        self.most_clean = most_clean
        self.rng = np.random.default_rng(seed)
        self.vectors = self.rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.softmax, self.bias = self.rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
        self.past_vectors, self.past_softmax, self.past_bias = np.full(BUCKETS, 1e-6, np.float32), 1e-6, 1e-6

    def weights(self) -> np.ndarray:
        return (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float64)

    def epoch(self, given: _Passages) -> None:
        target, grams, counts = given.target, given.grams, given.counts
        heads = np.cumsum(counts) - counts
        toxic = np.flatnonzero(target == 1)
        clean = self.rng.permutation(np.flatnonzero(target == 0))[: max(self.most_clean, 2 * len(toxic))]
        weight = np.array([1.0, min(20.0, len(clean) / max(1, len(toxic)))])
        chosen = np.concatenate((toxic, clean))
        chosen = np.concatenate([self.rng.permutation(chosen) for _ in range(max(1, LEAST_STEPS * 256 // len(chosen)))])
        for at in range(0, len(chosen), 256):
            passages = chosen[at : at + 256]
            size = given.sizes[passages]
            types, inverse = np.unique(given.which[ranges(given.starts[passages], size)], return_inverse=True)
            parts = grams[ranges(heads[types], counts[types])]
            part_heads, word_heads = np.cumsum(counts[types]) - counts[types], np.cumsum(size) - size
            word_vectors = np.add.reduceat(self.vectors[parts], part_heads, axis=0) / counts[types][:, None]
            means = np.add.reduceat(word_vectors[inverse], word_heads, axis=0) / size[:, None]
            logits = means @ self.softmax + self.bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(passages)), target[passages]] -= 1
            error *= weight[target[passages]][:, None] / len(passages)
            back = np.repeat((error @ self.softmax.T) / size[:, None], size, axis=0)
            to_words = np.stack([np.bincount(inverse, back[:, d], len(types)) for d in range(DIMENSIONS)], axis=1)
            to_parts = np.repeat(to_words / counts[types][:, None], counts[types], axis=0)
            used, slot = np.unique(parts, return_inverse=True)
            step = np.stack([np.bincount(slot, to_parts[:, d], len(used)) for d in range(DIMENSIONS)], axis=1)
            self.past_vectors[used] += (step**2).mean(axis=1)
            self.vectors[used] -= 0.5 * step / np.sqrt(self.past_vectors[used])[:, None]
            step = means.T @ error
            self.past_softmax += (step**2).mean()
            self.softmax -= 0.1 * step / np.sqrt(self.past_softmax)
            step = error.sum(axis=0)
            self.past_bias += (step**2).mean()
            self.bias -= 0.1 * step / np.sqrt(self.past_bias)


def _choose_passages(weights: np.ndarray | None, bytes_per_row: int):
    """Cut whole texts into passages and pass on some of each text's.

    With ``weights`` that is the passage with the highest mean.  Without, they are
    drawn from all over the text until they fill ``bytes_per_row``, at least one.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, offsets = text_buffer(rows.column("text"))
                data = _LOWER[data]
                words = Words.of(data, offsets, _TABLE)
                if not len(words.starts):
                    continue
                n = np.diff(words.first)
                per_text = -(-n // PASSAGE_WORDS)
                text = np.repeat(np.arange(len(n)), per_text)
                place = ranges(np.zeros(len(n), np.int64), per_text)
                first = words.first[:-1][text] + place * PASSAGE_WORDS
                size = np.minimum(PASSAGE_WORDS, n[text] - place * PASSAGE_WORDS)
                opens, closes = words.starts[first], words.ends[first + size - 1]
                doc_id = rows.column("doc_id").to_numpy()[text]
                if weights is None:
                    rank = mix(mix(doc_id.astype(np.uint64)) + place.astype(np.uint64))
                else:
                    sample, which = _distinct(words)
                    grams, counts = subwords(data, words.starts[sample], words.ends[sample])
                    per_word = np.add.reduceat(weights[grams], np.cumsum(counts) - counts) / counts
                    sums = np.append(0, np.cumsum(per_word[which]))
                    rank = -(sums[first + size] - sums[first]) / size
                order = np.lexsort((rank, text))
                leads = np.append(True, text[order][1:] != text[order][:-1])
                if weights is None:
                    filled = np.cumsum((closes - opens)[order])
                    before = np.append(0, filled)[np.flatnonzero(leads)]
                    leads |= filled - np.repeat(before, per_text[per_text > 0]) <= bytes_per_row
                kept = np.sort(order[leads])
                passages = [data[a:b].tobytes() for a, b in zip(opens[kept], closes[kept])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id[kept]), pa.array(place[kept]), rows.column("toxic").take(pa.array(text[kept])), pa.array(passages, pa.binary())],
                    names=["doc_id", "place", "toxic", "passage"],
                )

    return choose


def _passages_of(texts: DataFrame, bytes_per_row: int, weights: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    chosen = texts.mapInArrow(_choose_passages(weights, bytes_per_row), "doc_id long, place long, toxic long, passage binary")
    rows = chosen.orderBy("doc_id", "place", "passage").select("toxic", "passage").toArrow().combine_chunks()
    return rows["passage"].combine_chunks(), rows["toxic"].to_numpy()


def _highest_means(texts: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """The highest passage mean of each whole text, and its label."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array(model.passages(*text_buffer(rows.column("text"))))], names=["toxic", "mean"])

    rows = texts.mapInArrow(measure, "toxic long, mean double").orderBy("toxic", "mean").toArrow()
    return rows["mean"].to_numpy(), rows["toxic"].to_numpy()


def _calibrate(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from passage means to weighted labels, by Newton's method."""
    spread = values.std() or 1.0
    x = np.stack(((values - values.mean()) / spread, np.ones(len(values))), axis=1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2
        beta += np.linalg.solve(curve, x.T @ (weights * (labels - p)) - 1e-2 * beta)
    return float(beta[0] / spread), float(beta[1] - beta[0] * values.mean() / spread)


def _train(texts: DataFrame, bytes_per_row: int, clean_passages: int) -> np.ndarray:
    """Weights of the n-gram buckets, learned from labelled texts of both classes."""
    training = _Training(clean_passages)
    passages, target = _passages_of(texts, bytes_per_row)
    if len(np.unique(target)) < 2:
        return np.zeros(BUCKETS)
    drawn = _Passages.of(passages, target)
    for _ in range(2):
        training.epoch(drawn)
    clean = passages.filter(pa.array(target == 0))
    del passages, drawn
    for _ in range(2):
        toxic, _ = _passages_of(texts.where("toxic = 1"), bytes_per_row, training.weights())
        training.epoch(_Passages.of(pa.concat_arrays([clean, toxic]), np.repeat([0, 1], [len(clean), len(toxic)])))
    return training.weights()


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, rows_per_class: int = FIT_ROWS_PER_CLASS, bytes_per_row: int = FIT_BYTES_PER_ROW,
    clean_passages: int = FIT_CLEAN_PASSAGES,
) -> ToxicityModel:
    """Fit on up to ``rows_per_class`` labelled documents of each class, drawn by a hash of doc_id.

    Passages from all over a text are drawn until they fill ``bytes_per_row``, and one pass over them takes
    ``clean_passages`` clean ones, or twice as many as toxic ones if that is more.

    First passages from all over a text carry its label; afterwards a toxic
    document teaches only through the passage of its whole text that looks most
    toxic.  The calibration reads whole texts, as scoring does, and weights the
    classes by their shares of all labels, so that scores don't depend on how
    many were drawn.  Rows without a label or doc_id are not used, and a label that is
    repeated counts once.  Without labels of both classes every text with words gets the same score.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic")).where("doc_id is not null").dropDuplicates(["doc_id"])
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]
    sample = drawn[0].unionByName(drawn[1])
    texts = Scratch(documents.sparkSession).table(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled")
    model = ToxicityModel(np.zeros(BUCKETS))
    found = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(found) < 2:
        share = float(max(found, default=0))
        model.scale, model.bias = 0.0, float(np.log((share + 0.01) / (1.01 - share)))
        return model
    model.weights = _train(texts, bytes_per_row, clean_passages)
    total = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    weight = np.array([total[c] / found[c] for c in (0, 1)]) * sum(found.values()) / sum(total.values())
    means, toxic = _highest_means(texts, model)
    means, toxic = means[~np.isnan(means)], toxic[~np.isnan(means)]
    model.scale, model.bias = _calibrate(means, toxic, weight[toxic])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row's whole text; null and wordless texts score 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(model.score(*text_buffer(rows.column("text"))))], names=["doc_id", "score"]
                )

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def is_held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of the documents, by checksum of the id, that never trains a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, all columns unchanged; repeated rows and those without an id too."""
    model = fit_toxicity(documents, labels.where(~is_held_out("doc_id")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield rows.filter(pa.array(model.score(*text_buffer(rows.column("text"))) < threshold))

    return documents.mapInArrow(keep, documents.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels is held out to measure the model."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out("doc_id"))
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
