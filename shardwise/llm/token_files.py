"""Token ids of a corpus in compact files: Huffman-coded blocks in ascending doc_id order.

The tokenizer runs once.  Its ids are counted over the whole corpus, which fixes
one codebook, and each document is coded with it.  A file holds independent
blocks of whole documents; checkpoints inside a block let a reader start in the
middle and decode many runs at once.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.huffman import CHECKPOINT_IDS, Codebook, code_lengths
from shardwise.llm.storage import Scratch
from shardwise.llm.words import Remembered, byte_set, distinct_pieces, ranges, slices, text_buffer
from shardwise.session import read_table, shuffle_partitions

END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK_BYTES = 1 << 20
# Longer slices repeat more of their pieces.
TEXT_SLICE_BYTES = 12 << 20
# Pieces of text whose ids a Python worker remembers.
REMEMBERED_PIECES = 800_000

_BLOCKS = (
    "part int, block int, first_id long, doc_ids binary, doc_known binary, n_ids binary, checkpoints binary, codes binary"
)


_VISIBLE = byte_set((0x21, 0x7E))
# First bytes of characters that are never white space.
_SOLID = byte_set((0x21, 0x7E), (0xC3, 0xDF), (0xE4, 0xF4))
_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A))

# Second bytes of the letters À to ÿ; the multiplication and division signs lie among them.
_ACCENTED = byte_set((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a byte-level tokenizer always starts a new piece, whatever stands around them.

    These are texts' starts, a space before a visible character, a full stop or
    comma after a Latin letter, and both sides of a single line break between visible ones.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    cut = np.zeros(len(data), bool)
    after, before = data[1:], data[:-1]
    cut[:-1] = (before == 0x20) & _SOLID[after]
    mark = np.flatnonzero((after == 0x2E) | (after == 0x2C)) + 1
    last, lead = data[mark - 1], data[mark - 2]
    cut[mark[_LETTER[last] | (mark > 1) & (lead == 0xC3) & _ACCENTED[last]]] = True
    line = np.flatnonzero(data[1:-1] == 0x0A) + 1
    line = line[_VISIBLE[data[line - 1]] & _SOLID[data[line + 1]]]
    cut[line] = cut[line + 1] = True
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.seen = Remembered(REMEMBERED_PIECES)

    def _find(self, pieces: list[bytes]) -> Iterator[bytes]:
        for at in range(0, len(pieces), 20_000):
            texts = [piece.decode("utf-8", "replace") for piece in pieces[at : at + 20_000]]
            for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                yield array("H" if self.width == 2 else "I", found.ids).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, the number of ids of each text, and how often each id occurs."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, f"u{self.width}"), np.zeros(len(offsets) - 1, np.int64), np.zeros(1, np.int64)
        distinct, which = distinct_pieces(data, starts)
        parts = self.seen.look_up(distinct, self._find)
        flat = np.frombuffer(b"".join(parts), f"u{self.width}")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // self.width
        counts = np.bincount(flat, np.repeat(np.bincount(which, minlength=len(parts)), sizes)).astype(np.int64)
        heads = (np.cumsum(sizes) - sizes)[which]
        sizes = sizes[which]
        ends = np.append(0, np.cumsum(sizes))
        return flat[ranges(heads, sizes)], np.diff(ends[np.searchsorted(starts, offsets)]), counts


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _tokenize(path: str, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for rows in slices(batch, "text", TEXT_SLICE_BYTES):
                ids, sizes, counts = encoder.encode(*text_buffer(rows.column("text")))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                counts = np.pad(counts, (0, max(0, end_id + 1 - len(counts))))
                counts[end_id] += len(sizes)
                edges = np.append(0, np.cumsum(sizes + 1)) * encoder.width
                packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids)])
                used = np.flatnonzero(counts)
                counted = [np.stack((used, counts[used])).tobytes(), *[None] * (len(sizes) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(sizes), encoder.width, np.int32)), packed, pa.array(counted, pa.binary())],
                    names=["doc_id", "width", "ids", "counts"],
                )

    return tokenize


def _ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(batch.column("ids"))
    width = batch.column("width")[0].as_py()
    return np.frombuffer(data.tobytes(), f"<u{width}"), offsets // width


def _unpack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts that came with each slice of texts."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for packed in batch.column("counts").to_pylist():
            ids, counts = np.frombuffer(packed, np.int64).reshape(2, -1)
            total = np.pad(total, (0, max(0, int(ids[-1]) + 1 - len(total))))
            total[ids] += counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def _code(lengths: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in batches:
            for rows in slices(batch, "ids"):
                ids, offsets = _ids_of(rows)
                data, heads, at = book.encode(ids, offsets[:-1])
                marks = [at[s:e:CHECKPOINT_IDS] - h * 8 for s, e, h in zip(offsets, offsets[1:], heads)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array([x.tobytes() for x in marks], pa.binary()),
                     pa.array([data[s:e] for s, e in zip(heads, heads[1:])], pa.binary())],
                    names=["doc_id", "n", "marks", "codes"],
                )

    return code


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, number, first, held, size = TaskContext.get().partitionId(), 0, 0, [], 0

    def block() -> pa.RecordBatch:
        doc_ids, counts, marks, codes = zip(*held)
        heads = np.cumsum([0, *map(len, codes)])
        moved = b"".join((np.frombuffer(m, np.int64) + h * 8).tobytes() for m, h in zip(marks, heads))
        row = {
            "part": part, "block": number, "first_id": first,
            "doc_ids": np.array([x or 0 for x in doc_ids], np.int64).tobytes(),
            "doc_known": np.array([x is not None for x in doc_ids]).tobytes(),
            "n_ids": np.array(counts, np.int64).tobytes(), "checkpoints": moved, "codes": b"".join(codes),
        }
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()),
            *((name, pa.binary()) for name in ("doc_ids", "doc_known", "n_ids", "checkpoints", "codes")),
        ]))

    for batch in batches:
        for doc in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "n", "marks", "codes"))):
            held.append(doc)
            size += len(doc[3])
            if size >= BLOCK_BYTES:
                yield block()
                number, first, held, size = number + 1, first + sum(d[1] for d in held), [], 0
    if held:
        yield block()


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` to each, and write ``path``/blocks and ``path``/codebook.

    Documents are ordered by doc_id, null first; rows that repeat a doc_id stay
    next to each other.  A null text counts as empty and holds only ``end_id``.
    The tokenizer file must lie at ``tokenizer_path`` on every machine.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark)
    tokens = scratch.table(
        documents.select("doc_id", "text").mapInArrow(_tokenize(tokenizer_path, end_id), "doc_id long, width int, ids binary, counts binary"), "tokens", "snappy"
    )
    # One row per id of the vocabulary, however large the corpus.
    slices_counted = tokens.select("counts").where("counts is not null")
    counted = slices_counted.mapInArrow(_unpack_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((row["id"] for row in counted), default=0) + 1, np.int64)
    counts[[row["id"] for row in counted]] = [row["n"] for row in counted]
    lengths = code_lengths(counts)
    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id int, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    (
        tokens.select("doc_id", "width", "ids").mapInArrow(_code(lengths), "doc_id long, n long, marks binary, codes binary")
        .repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(_build_blocks, _BLOCKS)
        .write.option("compression", "none").parquet(f"{path}/blocks")
    )
    scratch.drop(tokens)


def _decode(lengths: np.ndarray):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                n = np.frombuffer(row["n_ids"], np.int64)
                runs = -(-n // CHECKPOINT_IDS)
                sizes = np.full(int(runs.sum()), CHECKPOINT_IDS)
                sizes[np.cumsum(runs) - 1] = n - (runs - 1) * CHECKPOINT_IDS
                ids = book.decode(row["codes"], np.frombuffer(row["checkpoints"], np.int64), sizes)
                edges = np.append(0, np.cumsum(n))
                known = np.frombuffer(row["doc_known"], bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=~known), pa.array(np.full(len(n), row["part"], np.int32)),
                     pa.array(edges[:-1] + row["first_id"]), pa.array(n),
                     pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])],
                    names=["doc_id", "part", "place", "n_tokens", "ids"],
                )

    return decode


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files at ``path``: doc_id, start (ids of all documents before), n_tokens, ids.

    ``ids`` is a binary of little-endian unsigned 32-bit integers, ready for numpy.
    """
    book = spark.read.parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max((row["id"] for row in book), default=0) + 1, np.uint8)
    lengths[[row["id"] for row in book]] = [row["bits"] for row in book]
    blocks = spark.read.parquet(f"{path}/blocks")
    rows = blocks.mapInArrow(_decode(lengths), "doc_id long, part int, place long, n_tokens long, ids binary")
    # One row per file: the last block's first id and its own ids give the file's total.
    totals = blocks.select("part", "block", "first_id", "n_ids").mapInArrow(_block_ends, "part int, total long")
    files = sorted(totals.groupBy("part").agg(F.max("total").alias("total")).collect())
    before = np.append(0, np.cumsum([row["total"] for row in files])).tolist()
    offsets = spark.createDataFrame([(row["part"], before[i]) for i, row in enumerate(files)], "part int, before long")
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = [f + int(np.frombuffer(n, np.int64).sum()) for f, n in zip(batch.column("first_id").to_pylist(), batch.column("n_ids").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(ends, pa.int64())], names=["part", "total"])


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back, and list each document's place and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = Scratch(spark).path("token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
