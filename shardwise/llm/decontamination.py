"""Benchmark passages in documents, found by SimHash over windows of the items' sizes.

Texts become runs of overlapping five-word shingles.  A window as long as an item
gets a 60-bit SimHash from running sums over its shingles.  Fingerprints within
the radius agree, up to a few bits, in at least one of four blocks; items are
indexed under every such variant of their blocks, so no pair within the radius is
missed.  Candidates are then compared exactly, by their shingle counts, which a
running sum gives for all windows at once.  Items are searched for in groups of
similar length, so that the work grows with their length and not with its square.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwise.llm.storage import Scratch
from shardwise.session import read_table, sized_broadcast

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 15
# A benchmark of more distinct shingles than this is searched for in parts.
SHINGLES_PER_PASS = 1_000_000
# Documents are cut into cells as long as the items searched for, and at least this long.
LEAST_CELL = 64

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCKS, _BLOCK_BITS = 4, 15


@dataclass(frozen=True)
class Lanes:
    """Sums of hash bits, side by side in longs of ``lanes`` sums with ``columns`` bits each.

    Column k holds the bits k, k + columns, and so on of each hash, so ``columns`` longs count all 60 bits.
    """

    lanes: int
    columns: int

    @property
    def ones(self) -> int:
        return sum(1 << self.columns * lane for lane in range(self.lanes))

    @property
    def most(self) -> int:
        """The most hashes whose bits a lane can count and compare."""
        return (1 << self.columns - 1) - 1

    def split(self, hashed: Column) -> list[Column]:
        return [F.shiftright(hashed, k).bitwiseAND(self.ones) for k in range(self.columns)]

    def fingerprint(self, sums: list[Column], n: Column) -> Column:
        """Bits set in more than half of ``n`` hashes: twice a lane's sum plus the fill reaches its top bit."""
        top = self.columns - 1
        fill = (F.lit(self.most).cast("long") - n) * F.lit(self.ones)
        bits = [F.shiftright((total * 2 + fill).bitwiseAND(self.ones << top), top - k) for k, total in enumerate(sums)]
        return reduce(lambda a, b: a.bitwiseOR(b), bits)


def lanes_for(length: int) -> Lanes:
    """The most compact lanes that can count windows of ``length`` shingles."""
    return next(lanes for lanes in (Lanes(4, 15), Lanes(2, 30)) if length <= lanes.most)


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _shingle(words: Column, at: Column) -> Column:
    """Hash of the words from ``at``; a text of fewer words is one shingle."""
    return F.xxhash64(*(F.get(words, at + i) for i in range(SHINGLE_WORDS)))


def _places(n_words: Column) -> Column:
    """Places of all shingles of a text, none for a text without words."""
    last = F.greatest(n_words - SHINGLE_WORDS, F.lit(0))
    return F.when(n_words > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _block(fingerprint: Column, number: int) -> Column:
    return F.shiftright(fingerprint, number * _BLOCK_BITS).bitwiseAND((1 << _BLOCK_BITS) - 1)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """item_id, n and shingles of each item; items without words are left out."""
    words = benchmark.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words") > 0)
    rows = words.select("item_id", "words", F.explode(_places(F.size("words"))).alias("at")).select("item_id", _shingle(F.col("words"), F.col("at")).alias("shingle"))
    return rows.groupBy("item_id").agg(F.count("*").alias("n"), F.collect_list("shingle").alias("shingles"))


def _fingerprints(items: DataFrame, lanes: Lanes) -> DataFrame:
    """item_id, n and fingerprint of each item."""
    names = [f"s{k}" for k in range(lanes.columns)]
    sums = items.select("item_id", "n", F.explode("shingles").alias("shingle")).groupBy("item_id", "n").agg(
        *(F.sum(x).alias(name) for name, x in zip(names, lanes.split(F.col("shingle"))))
    )
    return sums.select("item_id", "n", lanes.fingerprint([F.col(name) for name in names], F.col("n")).alias("fingerprint"))


def _windows(documents: DataFrame, items: DataFrame, lengths: list[int], lanes: Lanes, scratch: Scratch) -> DataFrame:
    """(doc_id, n, fingerprint) of every item-sized window that can be similar enough.

    Similar texts share most shingles.  So windows are only formed where a
    document has shingles of the benchmark, and only if enough of theirs are.
    """
    known = F.broadcast(items.select(F.explode("shingles").alias("shingle")).distinct())
    longest = max(lengths)
    before, size = longest // 8 + 1, max(LEAST_CELL, longest)
    texts = documents.select("doc_id", word_list(F.col("text")).alias("words"))
    start = F.greatest(F.col("cell") * size - before, F.lit(0))
    matched = (
        texts.select("doc_id", F.posexplode(F.transform(_places(F.size("words")), lambda at: _shingle(F.col("words"), at))).alias("at", "shingle"))
        .join(known, "shingle", "left_semi").select("doc_id", F.floor(F.col("at") / size).cast("int").alias("cell")).distinct()
        .groupBy("doc_id").agg(F.collect_list("cell").alias("cells"))
    )
    # Only now are words taken along, once for each cell.
    cells = (
        texts.join(sized_broadcast(scratch.table(matched, "cells")), "doc_id").select("doc_id", "words", F.explode("cells").alias("cell"))
        .groupBy("doc_id", "cell").agg(F.first(F.slice("words", start + 1, before + size + longest + SHINGLE_WORDS)).alias("words"))
    )
    along = Window.partitionBy("doc_id", "cell").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    marked = known.select("shingle", F.lit(1).alias("hit"))
    names = ["hits", *(f"s{k}" for k in range(lanes.columns))]
    sums = (
        cells.select("doc_id", "cell", "words", F.explode(_places(F.size("words"))).alias("at"))
        .select("doc_id", "cell", "at", _shingle(F.col("words"), F.col("at")).alias("shingle")).join(marked, "shingle", "left")
        .select("doc_id", "cell", "at", *(F.sum(x).over(along).alias(name) for name, x in zip(names, [F.coalesce("hit", F.lit(0)), *lanes.split(F.col("shingle"))])))
    )
    runs = sums.groupBy("doc_id", "cell").agg(F.array_sort(F.collect_list(F.struct("at", *names))).alias("run"))
    total = lambda name, at, n: F.get("run", at + n - 1)[name] - F.coalesce(F.get("run", at - 1)[name], F.lit(0))
    least = 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    # Windows are picked inside the run, so that no row carries a copy of it.
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.size("run"))
    places = lambda n: F.filter(F.sequence(F.lit(0), F.size("run") - n), lambda at: total("hits", at, n) >= n * least - 1e-9)
    window = lambda at, n: F.struct(n.alias("n"), lanes.fingerprint([total(name, at, n) for name in names[1:]], n).alias("fingerprint"))
    found = F.flatten(F.transform(fitting, lambda n: F.transform(places(n), lambda at: window(at, n))))
    return runs.select("doc_id", F.explode(found).alias("window")).select("doc_id", "window.n", "window.fingerprint").distinct()


def _variants(radius: int) -> Column:
    """All masks that flip as many bits as the closest block of a pair within ``radius`` can differ in."""
    flips = [sum(1 << bit for bit in bits) for n in range(radius // _BLOCKS + 1) for bits in combinations(range(_BLOCK_BITS), n)]
    return F.from_json(F.lit(str(flips)), "array<long>")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Each document and benchmark item that it holds: doc_id, item_id, similarity and first word ``at``.

    ``at`` is the start of the most similar window, the first on ties.  Null and
    empty texts match nothing, nor do items without words.  An item of fewer than
    five words is one shingle and matches only a document of just those words.
    Rows that repeat a doc_id are read as one document, and items that repeat an
    item_id as one item.  Rows without a doc_id can't be named and are left out.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark)
    items = scratch.table(benchmark_items(benchmark), "items")
    size = items.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    passes = -(-size // SHINGLES_PER_PASS)
    parts = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i) for i in range(passes)]
    found = []
    for part in parts:
        by_length = defaultdict(list)
        for row in part.select("n").distinct().collect():
            by_length[max(LEAST_CELL, 1 << (row["n"] - 1).bit_length())].append(row["n"])
        for most, lengths in sorted(by_length.items()):
            alike = part.where(F.col("n").between(min(lengths), max(lengths)))
            found.append(_find(documents, alike, sorted(lengths), lanes_for(most), min_similarity, radius, scratch))
    if not found:
        return spark.createDataFrame([], "doc_id long, item_id long, similarity double, at int")
    return reduce(DataFrame.unionByName, found)


def _find(
    documents: DataFrame, items: DataFrame, lengths: list[int], lanes: Lanes, min_similarity: float, radius: int, scratch: Scratch
) -> DataFrame:
    """The same for items of similar length."""
    numbers = F.array(*(F.struct(F.lit(b).alias("number"), _block(F.col("fingerprint"), b).alias("value")) for b in range(_BLOCKS)))
    index = (
        _fingerprints(items, lanes).select("item_id", "n", F.col("fingerprint").alias("item_fingerprint"), F.explode(numbers).alias("block"))
        .select("*", F.explode(_variants(radius)).alias("flip"))
        .select("item_id", "n", "item_fingerprint", F.col("block.number").alias("number"), F.col("block.value").bitwiseXOR(F.col("flip")).alias("value"))
    )
    near = (
        _windows(documents, items, lengths, lanes, scratch).select("*", F.explode(numbers).alias("block")).select("*", "block.number", "block.value").drop("block")
        .join(index, ["n", "number", "value"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= radius)
    )
    return _compare(documents, items, scratch.table(near.select("doc_id", "item_id").distinct(), "candidates"), min_similarity)


def _compare(documents: DataFrame, items: DataFrame, candidates: DataFrame, min_similarity: float) -> DataFrame:
    """The best window of each candidate document and item, by weighted Jaccard similarity of their shingles.

    A shared shingle counts in the windows that hold it and hold fewer earlier
    copies of it than the item has.  These windows follow each other, so the
    shared count of every window is a running sum of their beginnings and ends.
    """
    counted = items.select("item_id", "n", F.explode("shingles").alias("shingle")).groupBy("item_id", "n", "shingle").agg(F.count("*").cast("int").alias("copies"))
    texts = documents.select("doc_id", word_list(F.col("text")).alias("words")).join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    shingles = F.transform(_places(F.size("words")), lambda at: _shingle(F.col("words"), at))
    shared = (
        texts.select("doc_id", F.size(_places(F.size("words"))).alias("places"), F.posexplode(shingles).alias("at", "shingle"))
        .join(F.broadcast(counted), "shingle").where(F.col("places") >= F.col("n")).join(candidates, ["doc_id", "item_id"], "left_semi")
        .groupBy("doc_id", "item_id", "n", "shingle", "copies").agg(F.array_sort(F.collect_set("at")).alias("found"), F.max("places").alias("places"))
    )
    since = lambda at, i: F.greatest(F.coalesce(F.get("found", i - F.col("copies")) + 1, F.lit(0)), at - F.col("n") + 1).cast("int")
    spans = F.transform("found", lambda at, i: F.array(F.struct(since(at, i).alias("at"), F.lit(1).alias("step")), F.struct((at + 1).alias("at"), F.lit(-1).alias("step"))))
    along = Window.partitionBy("doc_id", "item_id").orderBy("at")
    counts = (
        shared.select("doc_id", "item_id", "n", "places", F.explode(F.flatten(spans)).alias("edge"))
        .groupBy("doc_id", "item_id", F.col("edge.at").alias("at")).agg(F.sum("edge.step").alias("step"), F.max("n").alias("n"), F.max("places").alias("places"))
        .withColumn("shared", F.sum("step").over(along)).where(F.col("at") <= F.col("places") - F.col("n"))
    )
    return _best(counts.select("doc_id", "item_id", "at", (F.col("shared") / (2 * F.col("n") - F.col("shared"))).alias("similarity")), min_similarity)


def _best(compared: DataFrame, min_similarity: float) -> DataFrame:
    best = F.max(F.struct("similarity", -F.col("at")))
    return compared.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", F.col("item_id").cast("long").alias("item_id"), "best.similarity", (-F.col("best.col2")).alias("at")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, all columns unchanged; repeated rows and those without a doc_id too."""
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    found = find_benchmark_passages(documents.select(key.alias("doc_id"), "text"), benchmark)
    name = "hash of text"
    leaking = found.select(F.col("doc_id").alias(name)).distinct()
    return documents.withColumn(name, key).join(leaking, name, "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
