"""Removal of passages that repeat earlier ones, by super-k-mer partitioning.

A window is a run of ``window`` consecutive words.  Consecutive windows that
share a minimiser, the smallest hash of the short word runs inside them, travel
as one packed string to the partition of that minimiser.  Equal windows have
equal minimisers and so meet there, where a sort finds the first of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.words import SLICE_BYTES, WHITESPACE, Words, rolling, slices, sliding_min, text_buffer, word_bytes
from shardwise.session import read_table, shuffle_partitions

WINDOW_WORDS = 20
MINIMISER_WORDS = 4
# Runs of words found in at least this share of sampled documents are avoided as minimisers.
FREQUENT_SHARE = 0.002
FREQUENT_MOST = 50_000
SAMPLE_SHARE = 0.01
# Packed strings hold each word about three times, so they are spread over more partitions than other shuffles.
PARTS_PER_PARTITION = 2
# Packed strings that a task gathers before it compares them and lets repeated ones go.
HELD_BYTES = 64 << 20

_TABLE = word_bytes(WHITESPACE)
_TOP = np.uint64(1 << 63)
_PACKED = "part int, places binary, texts binary"


def _count_runs(minimiser_words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words.of(*text_buffer(part.column("text")), _TABLE)
                runs = rolling(words.hashes, minimiser_words)
                owner = words.text_of()[: len(runs)].astype(np.uint64)
                once = np.unique(np.stack((runs, owner), axis=1), axis=0)[:, 0]
                values, counts = np.unique(once, return_counts=True)
                keep = counts > 1
                yield pa.RecordBatch.from_arrays([pa.array(values[keep].view(np.int64)), pa.array(counts[keep])], names=["run", "n"])

    return count


def frequent_runs(documents: DataFrame, minimiser_words: int = MINIMISER_WORDS) -> np.ndarray:
    """Hashes of short word runs that many documents share, from a sample, at most FREQUENT_MOST.

    They only steer which partition compares a window, so that a common phrase
    in many contexts crowds none.  What is found does not depend on them.
    """
    sample = documents.sample(SAMPLE_SHARE, seed=7)
    runs = sample.mapInArrow(_count_runs(minimiser_words), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    total = sample.count()
    most = runs.where(F.col("n") >= max(3, FREQUENT_SHARE * total)).orderBy(F.desc("n"), "run").limit(FREQUENT_MOST)
    return np.sort(np.array([row["run"] for row in most.collect()], np.int64).view(np.uint64))


def _minimisers(words: Words, window: int, minimiser_words: int, frequent: np.ndarray) -> np.ndarray:
    """The minimiser of every window; frequent runs sort after all others."""
    runs = rolling(words.hashes, minimiser_words)
    values = runs & ~_TOP
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)
        values |= np.where(frequent[at] == runs, _TOP, np.uint64(0))
    return sliding_min(values, window - minimiser_words + 1)


def _valid_windows(words: Words, window: int) -> np.ndarray:
    """True for each window that lies within one text."""
    n = max(0, len(words.starts) - window + 1)
    last = words.first[1:][words.text_of()[:n]]
    return np.arange(n) + window <= last


def _pack(partitions: int, window: int, minimiser_words: int, frequent: np.ndarray):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for rows in slices(batch, "text"):
                data, offsets = text_buffer(rows.column("text"))
                words = Words.of(data, offsets, _TABLE)
                valid = _valid_windows(words, window)
                if not valid.any():
                    continue
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                lowest = _minimisers(words, window, minimiser_words, frequent)
                owner = words.text_of()[: len(valid)]
                opens = valid.copy()
                opens[1:] &= ~valid[:-1] | (lowest[1:] != lowest[:-1]) | (owner[1:] != owner[:-1])
                closes = valid.copy()
                closes[:-1] &= ~valid[1:] | opens[1:]
                first, last = np.flatnonzero(opens), np.flatnonzero(closes)
                doc, at = ids[owner[first]].astype(np.int64), first - words.first[owner[first]]
                spans = np.stack((words.starts[first], words.ends[last + window - 1]), axis=1)
                gone = _collapse(data, spans, rolling(words.hashes, window)[first], doc, at)
                part = (lowest[first] & ~_TOP) % np.uint64(partitions)
                places = np.stack((doc, at, last - first + 1, spans[:, 1] - spans[:, 0]), axis=1)
                places[gone, 3] = 0  # an earlier copy travels; this one is only passed on as repeated
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(partitions + 1))
                raw, spans = data.tobytes(), np.where(gone[:, None], 0, spans)
                out: dict[str, list] = {"part": [], "places": [], "texts": []}
                for p in np.flatnonzero(np.diff(cuts)).tolist():
                    mine = order[cuts[p] : cuts[p + 1]]
                    out["part"].append(p)
                    out["places"].append(squeeze.compress(places[mine].T.tobytes()))
                    out["texts"].append(squeeze.compress(b"".join([raw[s:e] for s, e in spans[mine].tolist()])))
                yield pa.RecordBatch.from_pydict(out, pa.schema([("part", pa.int32()), ("places", pa.binary()), ("texts", pa.binary())]))

    return pack


def _collapse(data: np.ndarray, spans: np.ndarray, hashes: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """True for each packed string of which this slice holds an identical earlier one."""
    order = np.lexsort((at, doc, spans[:, 1] - spans[:, 0], hashes))
    same = hashes[order][1:] == hashes[order][:-1]
    gone = np.zeros(len(order), bool)
    raw = memoryview(data)
    for i in np.flatnonzero(same).tolist():
        (s, e), (t, f) = spans[order[i]], spans[order[i + 1]]
        gone[order[i + 1]] = e - s == f - t and raw[s:e] == raw[t:f]
    return gone


def _mark(window: int, held_bytes: int):
    """Find the windows of one partition whose words also start earlier, as runs of covered words.

    Once the strings held fill ``held_bytes`` they are compared, and those that hold no first window are let
    go.  Copies of a passage thus never pile up in one task, however many slices of the corpus hold it.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        places, texts, size, limit = [], [], 0, held_bytes
        for batch in batches:
            for place, text in zip(batch.column("places"), batch.column("texts")):
                places.append(np.frombuffer(expand.decompress(place.as_py()), np.int64).reshape(4, -1))
                texts.append(expand.decompress(text.as_py()))
                size += len(texts[-1])
                if size >= limit:
                    covered, places, texts = _compare(places, texts, window)
                    yield from covered
                    size = len(texts[0])
                    limit = max(held_bytes, 2 * size)
        if places:
            yield from _compare(places, texts, window)[0]

    return mark


def _compare(places: list[np.ndarray], texts: list[bytes], window: int) -> tuple[list[pa.RecordBatch], list[np.ndarray], list[bytes]]:
    """Covered words of some packed strings, and the strings with a window that none of them holds earlier."""
    table, raw = np.concatenate(places, axis=1), b"".join(texts)
    places.clear()
    texts.clear()
    doc, at, count, _ = known = table[:, table[3] == 0]
    covered = [_covered(doc, at, at + count + window - 1)] if known.size else []
    table = table[:, table[3] > 0]
    doc, at, _, size = table
    offsets = np.append(0, np.cumsum(size))
    found = _windows(np.frombuffer(raw, np.uint8), offsets, window)
    place = at[found.owner] + found.place
    order = np.lexsort((place, doc[found.owner], found.hashes))
    head = np.append(True, found.hashes[order][1:] != found.hashes[order][:-1])[: len(order)]
    leader = np.empty(len(order), np.int64)
    leader[order] = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    repeated = leader != np.arange(len(order))
    _drop_false_matches(repeated, leader, order, found, raw)
    hit = np.flatnonzero(repeated)
    covered.append(_covered(doc[found.owner[hit]], place[hit], place[hit] + window))
    first = np.unique(found.owner[~repeated])
    kept = b"".join([raw[s:e] for s, e in zip(offsets[first].tolist(), offsets[first + 1].tolist())])
    return covered, [table[:, first]], [kept]


@dataclass
class Windows:
    """Every window of some packed strings: hash, string, place in it, and byte span."""

    hashes: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def _windows(data: np.ndarray, offsets: np.ndarray, window: int) -> Windows:
    """Windows of all strings, a slice of strings at a time to bound the arrays over bytes."""
    parts, start = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)], 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
        low = offsets[start]
        words = Words.of(data[low : offsets[stop]], offsets[start : stop + 1] - low, _TABLE)
        valid = np.flatnonzero(_valid_windows(words, window))
        owner = words.text_of()[valid]
        parts.append((
            rolling(words.hashes, window)[valid], owner + start, valid - words.first[owner],
            words.starts[valid] + low, words.ends[valid + window - 1] + low,
        ))
        start = stop
    return Windows(*map(np.concatenate, zip(*parts)))


def _drop_false_matches(repeated: np.ndarray, leader: np.ndarray, order: np.ndarray, found: Windows, raw: bytes) -> None:
    """Compare the words behind equal hashes; windows in step with each other are compared as one run."""
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return
    first = leader[hit]
    apart = (np.diff(hit) != 1) | (np.diff(first) != 1) | (np.diff(found.owner[hit]) != 0) | (np.diff(found.owner[first]) != 0)
    heads = np.flatnonzero(np.append(True, apart))
    tails = np.append(heads[1:], len(hit)) - 1
    spans = found.begin[hit[heads]], found.end[hit[tails]], found.begin[first[heads]], found.end[first[tails]]
    wrong = [
        i for i, (s, e, t, f) in enumerate(zip(*(x.tolist() for x in spans)))
        if raw[s:e] != raw[t:f] and raw[s:e].split() != raw[t:f].split()
    ]
    if not wrong:
        return
    # Two different windows share a hash: settle the runs concerned by their words.
    tied = np.unique(np.concatenate([first[heads[i] : tails[i] + 1] for i in wrong]))
    seen = set()
    for i in order[np.isin(leader[order], tied)].tolist():
        text = b" ".join(raw[found.begin[i] : found.end[i]].split())
        repeated[i] = text in seen
        seen.add(text)


def _covered(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Merge overlapping runs of words of the same document."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])))
        firsts = np.flatnonzero(new)
        doc, start, end = doc[firsts], start[firsts], np.maximum.reduceat(end, firsts)
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(end)], names=["doc_id", "start", "end"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            n_words, n_removed, kept = [], [], []
            for text, cuts in zip(rows.column("text"), rows.column("cuts").to_pylist()):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                total, left, at = len(words), [], 0
                for cut in sorted(cuts or [], key=lambda c: c["start"]):
                    left += words[at : max(at, cut["start"])]
                    at = max(at, cut["end"])
                left = left + words[at:] if at else words
                n_words.append(total)
                n_removed.append(total - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, minimiser_words: int = MINIMISER_WORDS) -> DataFrame:
    """Remove each word covered by a window whose words also start earlier in the table.

    Earlier means in a document with a smaller doc_id, or earlier in the same
    one.  Windows are judged on the input, not on what is left of it.  Returns
    doc_id, n_words, n_removed and kept_text (kept words joined by one space).
    A null text has no words.  Documents need distinct ids: rows without an id,
    or that repeat one, come out but may lose passages that they hold alike.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("doc_id", F.lit(-1)).alias("key"), "doc_id", F.col("text").cast("binary").alias("text"))
    keyed = texts.select(F.col("key").alias("doc_id"), "text")
    partitions = PARTS_PER_PARTITION * shuffle_partitions(spark)
    packed = keyed.mapInArrow(_pack(partitions, window, minimiser_words, frequent_runs(keyed, minimiser_words)), _PACKED)
    covered = packed.repartitionById(partitions, F.col("part")).mapInArrow(_mark(window, HELD_BYTES), "doc_id long, start long, end long")
    cuts = covered.groupBy(F.col("doc_id").alias("key")).agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    return (
        texts.join(cuts, "key", "left").select("doc_id", "text", "cuts")
        .mapInArrow(_cut_out, "doc_id long, n_words long, n_removed long, kept binary")
        .select("doc_id", "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what is left."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
