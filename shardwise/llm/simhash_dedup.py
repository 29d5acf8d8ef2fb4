"""Near duplicates by SimHash, found around the anchor points of a covering code.

Two 64-bit fingerprints within ``max_bits`` differ in at most one bit in one of
``max_bits // 2 + 1`` equal parts.  In each part the codewords of a perfect
Hamming code are the anchors: every value lies within one bit of exactly one of
them, its home.  A fingerprint is copied to each anchor within that radius plus
one bit, and so meets every partner at the partner's home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.components import find_roots
from shardwise.llm.exact_dedup import rows_of
from shardwise.llm.storage import Scratch
from shardwise.session import read_table, shuffle_partitions

SHINGLE_WORDS = 3
MAX_BITS = 3
# Buckets up to this size are compared pair by pair, larger ones by search from member to member.
SMALL_BUCKET = 8


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if more than half of the shingle hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], 42) for s, e in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())], ">u8"
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of a very long text
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _add_fingerprints(shingle_words: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle_words) for x in batch.column("text")]
            values = np.array(prints, np.uint64).view(np.int64)
            yield batch.drop_columns(["text"]).append_column("print", pa.array(values))

    return add


def _part_bits(parts: int) -> list[tuple[int, int, int]]:
    """(shift, width, r) of each part: its bits, and the order r of the Hamming code on its low 2^r - 1 bits."""
    edges = [64 * i // parts for i in range(parts + 1)]
    return [(a, b - a, (b - a + 1).bit_length() - 1) for a, b in zip(edges, edges[1:])]


def _home(values: np.ndarray, r: int) -> np.ndarray:
    """Nearest codeword: flip the bit that the syndrome names, if any."""
    syndrome = np.zeros(len(values), np.uint64)
    for i in range(r):
        checked = sum(1 << (bit - 1) for bit in range(1, 1 << r) if bit >> i & 1)
        odd = np.bitwise_count(values & np.uint64(checked)) & 1
        syndrome |= odd.astype(np.uint64) << np.uint64(i)
    flip = np.where(syndrome > 0, np.uint64(1) << np.maximum(syndrome, np.uint64(1)) - np.uint64(1), np.uint64(0))
    return values ^ flip


def anchors(prints: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part, anchor and row number for each copy of each fingerprint."""
    out = []
    for part, (shift, width, r) in enumerate(_part_bits(parts)):
        values = prints >> np.uint64(shift) & np.uint64((1 << width) - 1)
        near = [_home(values, r)] + [_home(values ^ np.uint64(1 << bit), r) for bit in range(width)]
        table = np.sort(np.stack(near, axis=1), axis=1)
        fresh = np.ones(table.shape, bool)
        fresh[:, 1:] = table[:, 1:] != table[:, :-1]
        row, _ = np.nonzero(fresh)
        out.append((np.full(len(row), part), table[fresh], row))
    return tuple(np.concatenate(x) for x in zip(*out))


def _copy_to_anchors(parts: int):
    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 50_000):
                prints = batch.column("print").slice(at, 50_000).to_numpy().view(np.uint64)
                part, anchor, row = anchors(prints, parts)
                key = part.astype(np.int64) << 60 | anchor.astype(np.int64) if parts > 1 else anchor.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row].view(np.int64))], names=["anchor", "print"])

    return copy


def bucket_links(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_bits`` in each bucket; rows are sorted by anchor.

    A crowded bucket gives at most one link per member, not one per pair.
    """
    edges = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1], [True])))
    sizes = np.diff(edges)
    left, right = [], []
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for step in range(1, min(SMALL_BUCKET, len(anchor))):
        near = small[:-step] & (anchor[:-step] == anchor[step:])
        at = np.flatnonzero(near)
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        left.append(prints[at])
        right.append(prints[at + step])
    for start, size in zip(edges[:-1][sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        rest = np.unique(prints[start : start + size])
        while len(rest):
            root, queue, rest = rest[0], [rest[0]], rest[1:]
            while queue and len(rest):
                close = np.bitwise_count(rest ^ queue.pop()) <= max_bits
                found, rest = rest[close], rest[~close]
                queue.extend(found)
                left.append(np.full(len(found), root))
                right.append(found)
    if not left:
        return prints[:0], prints[:0]
    return np.concatenate(left), np.concatenate(right)


def _link_buckets(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in _with_end(batches):
            if batch is not None:
                anchor = np.concatenate((held[0], batch.column("anchor").to_numpy()))
                prints = np.concatenate((held[1], batch.column("print").to_numpy().view(np.uint64)))
                cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
                held = anchor[cut:], prints[cut:]
                anchor, prints = anchor[:cut], prints[:cut]
            else:
                anchor, prints = held
            if len(anchor) > 1:
                a, b = bucket_links(anchor, prints, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["v", "r"])

    return link


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _linked_prints(texts: DataFrame, scratch: Scratch, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``texts`` with ``print`` for ``text``, and (print, first_id, root) of each distinct fingerprint."""
    spark = texts.sparkSession
    others = [f"`{name}` {kind}" for name, kind in texts.dtypes if name != "text"]
    prints = scratch.table(texts.mapInArrow(_add_fingerprints(shingle_words), ", ".join([*others, "print long"])), "prints")
    distinct = scratch.table(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct")
    parts = max_bits // 2 + 1
    links = (
        distinct.select("print").mapInArrow(_copy_to_anchors(parts), "anchor long, print long")
        .repartition(shuffle_partitions(spark), "anchor").sortWithinPartitions("anchor")
        .mapInArrow(_link_buckets(max_bits), "v long, r long")
    )
    roots = find_roots(links, scratch)
    rooted = scratch.table(
        distinct.join(roots, distinct["print"] == roots["v"], "left")
        .select("print", "first_id", F.coalesce("r", "print").alias("root")), "rooted",
    )
    return prints, rooted


def group_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint every document and join those linked by at most ``max_bits`` differing bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links lead to.  A text without words has fingerprint zero and is
    linked like any other.  Rows that repeat a doc_id each come out; a row
    without a doc_id joins a component but never names it, unless all its members lack one.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    prints, rooted = _linked_prints(texts, scratch, shingle_words, max_bits)
    named = scratch.table(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "named")
    by_print = scratch.table(rooted.join(named, "root").select("print", "component_id"), "components")
    return prints.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group left, that with the smallest doc_id, all columns unchanged."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), digest, F.col("text").cast("binary").alias("text"))
    prints, rooted = _linked_prints(texts, Scratch(documents.sparkSession), shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("kept_id"), "text_sha256"))
    kept = prints.join(rooted.select("print", "root"), "print").groupBy("root").agg(first.alias("first")).select("first.kept_id", "first.text_sha256")
    return rows_of(documents, kept)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by SimHash distance."""
    return group_near_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
