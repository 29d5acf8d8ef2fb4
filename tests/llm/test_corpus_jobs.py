"""The corpus jobs' output columns and filters against brute force, and the whole pipeline."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shardwise.llm import decontamination, exact_dedup, license_scan, resharding, substring_dedup, token_files, toxicity

WORDS = " ".join(f"w{i}" for i in range(30))
# Texts made up for these tests.
TEXTS = {5: "a b", 3: None, 9: "a b", 4: "", 7: f"{WORDS} x", 8: f"y {WORDS}", 2: "The MIT License. mit license; Apache license", 1: "é" * 3000}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "web", 1) for i, text in TEXTS.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{path}/none/documents.parquet")
    return path


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(spark, folder):
    wanted = {}
    for i, text in TEXTS.items():
        group = [j for j, other in TEXTS.items() if (other or "") == (text or "")]
        wanted[i] = (max(group), len(group), i == max(group), sha(text or ""))
    assert by_id(exact_dedup.exact_copies(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == wanted


def test_repeated_passages(spark, folder):
    wanted = {i: (len((text or "").split()), 0, sha(" ".join((text or "").split()))) for i, text in TEXTS.items()}
    wanted[8] = (31, 30, sha("y"))
    assert by_id(substring_dedup.repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == wanted


def test_token_file_index(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    wanted, start = {}, 0
    for i in sorted(TEXTS):
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, token_files.END_ID]
        wanted[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert by_id(token_files.token_file_index(spark, folder), "start", "n_tokens", "ids_crc32") == wanted


def test_license_labels(spark, folder):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = by_id(license_scan.license_labels(spark, folder), "n_words", "n_base", "base_labels")
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [label for phrase, label in phrases.items() for at in range(len(words)) if tuple(words[at : at + len(phrase)]) == phrase]
        assert found[i][:2] == (len(words), len(places)) and (found[i][2] or "") == ",".join(sorted(set(places)))


def test_balanced_shards(spark, folder):
    found = by_id(resharding.balanced_shards(spark, folder), "size", "text_crc32", "shard", "slot")
    assert {i: row[:2] for i, row in found.items()} == {
        i: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text in TEXTS.items()}
    slots = Counter(row[2] for row in found.values())
    assert sorted(row[2:] for row in found.values()) == sorted((shard, slot) for shard, n in slots.items() for slot in range(n))
    assert resharding.balanced_shards(spark, f"{folder}/none").count() == 0


def test_shards_are_balanced(spark, tmp_path):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("source"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sizes = [r["size"] for r in resharding.balanced_shards(spark, str(tmp_path)).groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 16 and max(sizes) < 1.1 * min(sizes)


def test_leaks_of_several_lengths(spark):
    """Documents hold items of many lengths, whole, edited or cut down, between other words."""
    rng = np.random.default_rng(8)
    draw = lambda n: [f"v{x}" for x in rng.integers(0, 3000, n)]
    items = {n: draw(n) for n in (5, 6, 30, 70, 300, 900)}
    texts = []
    for n, item in items.items():
        edited = [*item[: n // 2], "edit", *item[n // 2 :]]
        texts += [[*draw(40), *item, *draw(40)], [*draw(3), *edited], item[: n // 2]]
    shingles = lambda words: Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    wanted = {}
    for i, words in enumerate(texts):
        for n, item in items.items():
            mine = shingles(item)
            size = mine.total()
            shared = [(shingles(words[at : at + n]) & mine).total() for at in range(len(words) - n + 1)]
            best = max(shared, default=0) / (2 * size - max(shared, default=0))
            if best >= 0.8:
                wanted[i, n] = (pytest.approx(best), shared.index(max(shared)))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark)
    assert {(r["doc_id"], r["item_id"]): (r["similarity"], r["at"]) for r in found.collect()} == wanted and len(wanted) > 8


def test_contaminated_rows_go_with_or_without_an_id(spark):
    schema = "doc_id long, text string, item_id int"
    rows = [(1, f"x {WORDS}", 1), (None, WORDS, 2), (None, "clean", 3), (2, None, 4), (2, "clean too", 5), (2, "clean too", 5)]
    kept = decontamination.drop_contaminated(spark.createDataFrame(rows, schema), spark.createDataFrame([(1, WORDS)], "item_id long, text string"))
    assert kept.columns == ["doc_id", "text", "item_id"] and sorted(r["item_id"] for r in kept.collect()) == [3, 4, 5, 5]


def test_toxic_rows_go_with_or_without_an_id(spark):
    # The insult is made up for this test.
    texts = [("you gribbling snarkwit " * 3 if i % 2 else f"a calm day number {i} by the lake") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] * 2, "doc_id long, toxic int")
    rows = [*enumerate(texts), (None, texts[1]), (None, None), (0, texts[0])]
    docs = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id long, text string, score double")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    left = kept.collect()
    assert len(left) == 102 and not any("snarkwit" in (r["text"] or "") for r in left)
    assert toxicity.drop_toxic(docs.where("false"), labels).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, small_dir).collect()}
    texts = [r["text"] for r in documents.where(F.col("doc_id").isin(list(kept))).collect()]
    assert 0.5 * documents.count() < len(kept) < documents.count() and len(set(texts)) == len(texts) == len(kept)
