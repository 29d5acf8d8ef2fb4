"""The N best segmentations of each text into SentencePiece pieces, and back to text.

Forward Viterbi gives the best score of every prefix.  That is the exact cost of
what a backward search still has to cover, so A-star over the piece lattice
yields complete segmentations in order of score.  No piece has a space after
another character, or an ASCII letter next to a digit, mark or line break, so
the stretches of text between such places are searched once, remembered, and combined.
"""

from __future__ import annotations

import heapq
import math
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.words import Remembered, byte_set, distinct_pieces, ranges, slices, text_buffer
from shardwise.session import read_table

MODEL_FILE = "piece_bpe_32k.model"
BEST = 3
# Log-probability of one byte of a character that has no piece.
BYTE_SCORE = -25.0
REMEMBERED_STRETCHES = 300_000
TEXT_SLICE_BYTES = 5 << 20
DECODED_IDS = 200_000

_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A))
_MARK = byte_set((0x00, 0x1F), (0x21, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def stretch_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places that no piece reaches across: texts' starts, first spaces, and between ASCII letters and marks."""
    cut = np.zeros(len(data), bool)
    before, after = data[:-1], data[1:]
    cut[1:] = (after == 0x20) & (before != 0x20) | _LETTER[before] & _MARK[after] | _MARK[before] & _LETTER[after]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)

# Replace so many ids, from this place on, by others.
Change = tuple[int, int, list[int]]
_ENCODED = (
    "doc_id long, ids array<int>, "
    "segmentations array<struct<score: double, changes: array<struct<at: int, size: int, ids: array<int>>>>>, "
    "decoded_crc32 long"
)


class PieceLattice:
    """Pieces of one model with their log-probabilities.

    Scores of a BPE model are merge ranks; they become log-probabilities that
    fall with the rank.  Inside this class a space stands for itself.
    """

    def __init__(self, path: str, best: int = BEST) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in normal}
        if all(s <= 0 and s == int(s) for s in scores.values()):
            scores = {i: -math.log(2 - s) for i, s in scores.items()}
        self.best = best
        self.pieces = {model.id_to_piece(i).replace("▁", " "): ((i,), scores[i]) for i in normal}
        # Pieces by their text, and None for text that only begins one.
        self.tree = dict.fromkeys(piece[:n] for piece in self.pieces for n in range(1, len(piece))) | self.pieces
        self.bytes = [0] * 256
        texts = [b""] * len(ids)
        for i in ids:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[1:-1], 16)
                self.bytes[value], texts[i] = i, bytes([value])
        for piece, ((i,), _) in self.pieces.items():
            texts[i] = piece.encode()
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.text_sizes = np.array(list(map(len, texts)))
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        for piece in self.pieces:
            raw = np.frombuffer(piece.encode(), np.uint8)
            if len(stretch_starts(raw, np.array([0, len(raw)]))) > 1:
                raise ValueError(f"piece {piece!r} reaches over a place where texts are cut")
        self.known = Remembered(REMEMBERED_STRETCHES)

    def _edges(self, text: str) -> tuple[list[list[tuple[int, float, tuple[int, ...]]]], list[float]]:
        """Pieces that end at each place of a stretch, and the best score of the text before each place."""
        find, size = self.tree.get, len(text)
        into = [[] for _ in range(size + 1)]
        ahead = [0.0] + [-math.inf] * size
        for start in range(size):
            here = ahead[start]
            for end in range(start + 1, size + 1):
                found = find(text[start:end], False)
                if not found:
                    if end == start + 1:
                        ids = tuple([self.bytes[b] for b in text[start].encode("utf-8", "replace")])
                        found = ids, BYTE_SCORE * len(ids)
                    elif found is None:
                        continue
                    else:
                        break
                ids, score = found
                into[end].append((start, score, ids))
                if here + score > ahead[end]:
                    ahead[end] = here + score
        return into, ahead

    def first(self, text: str) -> bytes:
        """Score of the best segmentation, how much worse the second best is, and the best's ids, packed.

        The second best uses a piece that the best does not, so it is the best
        way through any such piece.
        """
        into, ahead = self._edges(text)
        behind = [-math.inf] * len(into)
        behind[-1] = 0.0
        parts, on, second = [], len(text), -math.inf
        for end in range(len(text), 0, -1):
            after = behind[end]
            taken = end != on
            for start, score, ids in into[end]:
                through = after + score
                if through > behind[start]:
                    behind[start] = through
                through += ahead[start]
                if not taken and ahead[start] + score == ahead[end]:
                    taken, on = True, start
                    parts.append(ids)
                elif through > second:
                    second = through
        return array("d", (ahead[-1], ahead[-1] - second)).tobytes() + array("i", [i for ids in reversed(parts) for i in ids]).tobytes()

    def search(self, text: str) -> list[tuple[float, bytes]]:
        """Up to ``best`` segmentations of a stretch: score and ids, best first."""
        into, ahead = self._edges(text)
        queue = [(-ahead[-1], 0, len(text), 0.0, ())]
        order, visits, out = count(1), [0] * len(into), []
        while queue and len(out) < self.best:
            _, _, at, behind, path = heapq.heappop(queue)
            visits[at] += 1
            if visits[at] > self.best:  # as many better ways already lead on from here
                continue
            if at == 0:
                ids = array("i")
                while path:
                    ids.extend(path[0])
                    path = path[1]
                out.append((behind, ids.tobytes()))
                continue
            for start, score, ids in into[at]:
                heapq.heappush(queue, (-(ahead[start] + behind + score), next(order), start, behind + score, (ids, path)))
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list[tuple[float, list[Change]]]]]:
        """Best ids of all texts end to end, their number per text, and up to ``best`` segmentations of each text.

        A segmentation is its score and its changes to the best ids; the first has none.
        """
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        out: list[list[tuple[float, list[Change]]]] = [[(0.0, [])] for _ in sizes]
        if not len(full):
            return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64), out
        data = np.insert(data, offsets[:-1][full], 0x20)  # the space that a first word has in the vocabulary
        offsets = np.append(0, np.cumsum(sizes[full] + 1))
        starts = stretch_starts(data, offsets)
        distinct, which = distinct_pieces(data, starts)
        found = self.known.look_up(distinct, lambda new: (self.first(stretch.decode("utf-8", "replace")) for stretch in new))
        packed = np.frombuffer(b"".join(found), np.int32)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        heads = np.cumsum(lengths) - lengths
        scores, gaps = packed[heads[:, None] + np.arange(4)].view(np.float64).T
        lengths -= 4
        gaps = gaps[which]
        ids = packed[ranges(heads[which] + 4, lengths[which])]
        places = np.append(0, np.cumsum(lengths[which]))
        first = np.searchsorted(starts, offsets)
        totals = np.add.reduceat(scores[which], first[:-1])
        for row, start, end, total in zip(full.tolist(), first[:-1].tolist(), first[1:].tolist(), totals.tolist()):
            # Other choices matter only at the best - 1 stretches where the second costs least.
            near = np.arange(start, end)
            if len(near) >= self.best:
                near = np.argpartition(gaps[start:end], self.best - 2)[: self.best - 1] + start if self.best > 1 else near[:0]
            choices: list[tuple[float, tuple]] = [(0.0, ())]
            for i in sorted(near.tolist()):
                score, chosen = float(scores[which[i]]), found[which[i]][16:]
                others = [x for x in self.search(distinct[which[i]].decode("utf-8", "replace")) if x[1] != chosen]
                each = [(score, chosen), *others[: self.best - 1]]
                choices = heapq.nsmallest(
                    self.best,
                    [(loss + each[0][0] - score, (*swaps, (i, other)) if rank else swaps)
                     for loss, swaps in choices for rank, (score, other) in enumerate(each)],
                    key=lambda choice: choice[0],
                )
            out[row] = [
                (total - loss, [(int(places[i] - places[start]), int(places[i + 1] - places[i]), np.frombuffer(other, np.int32).tolist()) for i, other in swaps])
                for loss, swaps in choices
            ]
        n_ids = np.zeros(len(sizes), np.int64)
        n_ids[full] = np.diff(places[first])
        return ids, n_ids, out

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> list[bytes]:
        """UTF-8 texts of ids cut at ``edges``, without the space put before each first word."""
        sizes = self.text_sizes[ids]
        raw = self.text_bytes[ranges(self.text_starts[ids], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))[edges].tolist()
        return [raw[s + 1 : e] for s, e in zip(ends, ends[1:])]

    def checksums(self, ids: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """CRC-32 of the text decoded from each text's ids, a bounded number of ids at a time."""
        out, start = [], 0
        while start < len(edges) - 1:
            stop = max(start + 1, int(np.searchsorted(edges, edges[start] + DECODED_IDS, side="right")) - 1)
            part = self.decode(ids[edges[start] : edges[stop]], edges[start : stop + 1] - edges[start])
            out += map(zlib.crc32, part)
            start = stop
        return np.array(out, np.int64)


@lru_cache(maxsize=2)
def _lattice(path: str, best: int) -> PieceLattice:
    return PieceLattice(path, best)


def encode_pieces(documents: DataFrame, model_path: str, best: int = BEST) -> DataFrame:
    """doc_id, ``ids`` of the best segmentation, and ``segmentations``: up to ``best`` of every whole text.

    Each segmentation has a score and the changes that turn ``ids`` into it: from
    ``at`` on, ``size`` ids are replaced by others.  ``decoded_crc32`` is the CRC-32
    of the UTF-8 text that ``ids`` decode to, so a reader can compare it with the source.
    A null or empty text has one segmentation without ids.  Rows that repeat a doc_id each come out; other
    columns are left behind.  The model file must lie at ``model_path`` on every machine.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model_path, best)
        change = pa.struct([("at", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])
        kind = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))
        for batch in batches:
            for rows in slices(batch, "text", TEXT_SLICE_BYTES):
                ids, sizes, found = lattice.encode(*text_buffer(rows.column("text")))
                edges = np.append(0, np.cumsum(sizes))
                others = [[(score, [dict(zip(("at", "size", "ids"), c)) for c in changes]) for score, changes in each] for each in found]
                segmentations = pa.array([[{"score": score, "changes": changes} for score, changes in each] for each in others], kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids.astype(np.int32))),
                        segmentations,
                        pa.array(lattice.checksums(ids, edges)),
                    ],
                    names=["doc_id", "ids", "segmentations", "decoded_crc32"],
                )

    return documents.select("doc_id", "text").mapInArrow(encode, _ENCODED)


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """The text of a column of piece ids."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        lattice = _lattice(model_path, BEST)
        out = []
        for at in range(0, len(column), 500):
            part = column.slice(at, 500)
            edges = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy()))
            out += lattice.decode(part.flatten().to_numpy(), edges)
        return pa.array([text.decode("utf-8", "replace") for text in out], pa.string())

    return decode(ids)


def model_file(model_dir: str | None = None) -> str:
    return os.path.join(model_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def piece_segmentations(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The N best piece sequences of every document, with a checksum of the text decoded from the best."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), model_file(model_dir))
