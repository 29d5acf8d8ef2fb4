"""Corpus operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shardwise.llm import (
    decontamination,
    exact_dedup,
    huffman,
    license_scan,
    piece_segmentation,
    resharding,
    simhash_dedup,
    substring_dedup,
    token_files,
    toxicity,
    url_rules,
)
from shardwise.llm.storage import Scratch

SCHEMA = "doc_id long, text string, label string, run long, part int, n long"
PASSAGE = " ".join(f"word{i}" for i in range(40))
# Texts made up for these tests: copies, an edited copy, a shared passage, no words, null, one long word.
TEXTS = [
    "a b c", "a b c", "", None, " \n\t ", "x" * 20_000, "Ä é ✂ ▁ a  b", f"{PASSAGE} one", f"two {PASSAGE}", PASSAGE,
    "Released under the MIT License. mit license", "licensed under CC BY-NC 4.0", "a b c ", "first, second.\nThird  \n x",
    "<|endoftext|> and more", ("long text " * 3000) + "end",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with extra columns whose names the operators use inside, spread over partitions."""
    rows = [(i, text, "x", 1, 2, 3) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """A repeated row and rows without an id."""
    return spark.createDataFrame([(1, "a b", "x", 1, 2, 3)] * 2 + [(None, "a b", None, None, None, None), (None, None, "x", 1, 2, 3)], SCHEMA)


def test_exact_copies(docs, empty, odd):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.find_exact_copies(docs, block_bytes=7).collect()}
    assert found == {i: (max(g), len(g)) for g in groups.values() for i in g}
    assert exact_dedup.find_exact_copies(empty).count() == 0
    left = exact_dedup.drop_exact_copies(odd)
    assert left.columns == odd.columns
    assert sorted((r["doc_id"], r["text"]) for r in left.collect() if r["doc_id"]) == [(1, "a b")] and left.count() == 2


def test_repeated_passages(docs, empty, odd):
    seen, wanted = set(), {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        wanted[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == wanted
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    assert substring_dedup.remove_repeated_passages(odd).count() == 4


def test_common_passage_is_let_go_as_its_copies_come_in(spark, monkeypatch):
    # The same passage in every document, between words of its own; many partitions give many packed slices.
    texts = [" ".join([f"a{i}"] * (i % 7) + [PASSAGE] + [f"b{i}"] * (i % 5)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(24)
    for held_bytes in (1, 2000, substring_dedup.HELD_BYTES):
        monkeypatch.setattr(substring_dedup, "HELD_BYTES", held_bytes)
        found = {r["doc_id"]: r["kept_text"] for r in substring_dedup.remove_repeated_passages(docs).collect()}
        assert found.pop(0) == texts[0]
        assert found == {i: " ".join(texts[i].replace(PASSAGE, "").split()) for i in found}


def test_near_copies(docs, empty, odd):
    prints = [simhash_dedup.fingerprint((text or "").encode()) for text in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash_dedup.group_near_copies(docs).collect()}
    assert found == dict(enumerate(zip(prints, group)))
    assert simhash_dedup.group_near_copies(empty).count() == 0
    assert simhash_dedup.group_near_copies(odd).count() == 4
    left = simhash_dedup.drop_near_copies(odd)
    assert left.columns == odd.columns and sorted(r["text"] or "" for r in left.collect()) == ["", "a b"]


def test_anchors_bring_all_close_fingerprints_together():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a = rng.integers(0, 2**63, dtype=np.uint64)
        b = a
        for bit in rng.choice(64, 3, replace=False):
            b ^= np.uint64(1) << np.uint64(bit)
        part, anchor, row = simhash_dedup.anchors(np.array([a, b]), 2)
        met = [set(zip(part[row == i].tolist(), anchor[row == i].tolist())) for i in (0, 1)]
        assert met[0] & met[1]


def test_token_files_round_trip(spark, docs, empty, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch_dir}/full", path)
    start = 0
    for row in sorted(token_files.read_token_files(spark, f"{scratch_dir}/full").collect()):
        ids = [*tokenizer.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch_dir}/none", path)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_code_lengths_are_limited_and_decodable():
    counts = np.array([2**i for i in range(20)])
    lengths = huffman.code_lengths(counts, 8)
    assert lengths.max() == 8 and sum(2.0**-n for n in lengths.tolist()) <= 1


def test_pieces_decode_to_the_text(docs, empty):
    model = piece_segmentation.model_file()
    encoded = piece_segmentation.encode_pieces(docs, model)
    text = piece_segmentation.decode_pieces("ids", model).alias("text")
    found = encoded.select("doc_id", text, "segmentations", "decoded_crc32").collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: text or "" for i, text in enumerate(TEXTS)}
    assert {r["doc_id"]: r["decoded_crc32"] for r in found} == {i: zlib.crc32((text or "").encode()) for i, text in enumerate(TEXTS)}
    assert all(s["score"] <= r["segmentations"][0]["score"] + 1e-9 for r in found for s in r["segmentations"])
    assert piece_segmentation.encode_pieces(empty, model).count() == 0


def test_licenses(docs, empty):
    found = {(r["doc_id"], r["label"], r["first_word"]) for r in license_scan.scan_licenses(docs).where("template is not null").collect()}
    assert {(10, "mit", 3), (10, "mit", 5), (11, "cc-by-nc", 0)} <= found and {f[0] for f in found} == {10, 11}
    assert license_scan.scan_licenses(empty).count() == 0


def test_license_notices_with_edited_words(spark):
    # Notices made up for this test: words put in, and other licenses that differ by a word.
    texts = {
        "Redistribution and use in source and binary forms, with or without any modification, are permitted": "bsd",
        "x y Licensed under the terms of the Apache License, Version 2.0": "apache",
        "This Source Code Form is hereby subject to the terms of the Mozilla Public License": "mpl",
        "licensed under the Eclipse Public License version 2.0": None,
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": None,
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "licensed under CC BY-SA 4.0": "cc-by-sa",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["label"]) for r in license_scan.scan_licenses(docs).where("template is not null and not exact").collect()}
    assert found == {(i, label) for i, label in enumerate(texts.values()) if label}


def test_flow_moves_the_fewest_bytes():
    flow = resharding.cheapest_flow([10, 0, 2], [4, 4, 4])
    assert flow.sum(axis=1).tolist() == [10, 0, 2] and flow.sum(axis=0).tolist() == [4, 4, 4]
    assert flow.sum() - np.trace(flow) == 6


def test_benchmark_passages(spark, docs, empty):
    items = spark.createDataFrame([(7, PASSAGE), (8, "not there at all in any text"), (9, None), (10, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["at"]) for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert found == {(7, 7, 0), (8, 7, 1), (9, 7, 0)}
    assert decontamination.find_benchmark_passages(empty, items).count() == 0
    assert decontamination.find_benchmark_passages(docs, items.limit(0)).count() == 0


def test_benchmark_items_of_any_length(spark):
    rng = np.random.default_rng(4)
    item = rng.choice(list("abcde"), 17_000).tolist()
    edited = [*"vwxyz", *item[:9000], *"vwxyz" * 20, *item[9000:], "v"]
    texts = [" ".join(x) for x in (edited, ["v", *item], item[:16_500], item[::-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    shingles = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    wanted, size = Counter(shingles(item)), len(item) - 4
    shared = [(Counter(shingles(edited)[at : at + size]) & wanted).total() for at in range(len(edited) - len(item) + 1)]
    found = {r["doc_id"]: (r["at"], r["similarity"]) for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert found[0] == (shared.index(max(shared)), pytest.approx(max(shared) / (2 * size - max(shared))))
    assert found[1] == (1, 1.0) and 2 not in found


def test_mined_url_rules_of_many_tokens(spark):
    # Only all four tokens together tell the verdict.
    rows = [(["a", "b", "c", "d"], "block")] * 9 + [([x for x in "abcd" if x != gone], "allow") for gone in "abcd"] * 9
    examples = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    blocking = url_rules.mine_rules(examples, Scratch(spark)).where("verdict = 'block'").collect()
    assert sorted(r["token"] for r in blocking) == ["a", "b", "c", "d"] and {r["needs"] for r in blocking} == {4}


def test_url_tokens_that_come_together_are_one(spark):
    fixed = "/".join(f"part{c}" for c in "abcdefghijklmnopqrstuvwxyz")
    rows = [(i, f"http://a.com/{'de' if i % 2 else 'fr'}/{fixed}/{i}") for i in range(200)] + [(200, f"http://x.net/de/{fixed}")]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"))
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {i: "block" if i % 2 else "allow" for i in range(200)} | {200: "block"}


def test_url_verdicts_of_repeated_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://x.org/a", "h", 1), (1, "http://x.org/a", "h", 1), (None, None, None, None)],
                                  "page_id long, url string, host string, id int")
    assert sorted(map(tuple, url_rules.judge_urls(pages).collect()), key=str) == [(1, "x.org", "/a", "org/", "allow"), (None, "", "", None, "allow")]
    assert url_rules.judge_urls(pages.where("false")).count() == 0


def test_listed_url_rules(spark):
    urls = ["http://a.example.org/es/1", "http://EXAMPLE.org/en/12?x", "https://b.com/de/", "https://b.com/fr/#y", "no url", None, "http://x.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages).collect()}
    assert [found[i][0] for i in range(7)] == ["example.org/es/", "example.org/en/1", "com/de/", "com/fr/", None, None, None]
    assert found[0][1] == found[1][1] == found[2][1] == "block" and found[3][1] == "allow"


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = {r["doc_id"]: r for r in toxicity.toxicity_scores(spark, folder).where("held_out").collect()}
    held = [(r["toxic"], scores[r["doc_id"]]["score"]) for r in labels.collect() if r["doc_id"] in scores]
    assert all(zlib.crc32(str(i).encode()) % 4 == 2 for i in scores)
    toxic, clean = ([s for t, s in held if t == c] for c in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.85


def test_toxicity_scores_keep_the_share_of_toxic_labels(spark):
    rows = [(i, "the same words in every text", int(i % 10 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs, rows_per_class=30)
    assert toxicity.score_toxicity(docs, model).first()["score"] == pytest.approx(0.1, abs=0.02)


def test_toxicity_is_learned_from_the_end_of_long_texts(spark):
    rng = np.random.default_rng(5)
    # Texts and the insult are made up for this test.
    filler = [" ".join(f"{a}{b}" for a, b in rng.choice(["lo", "mi", "ra", "tu", "ken", "sol"], (2500, 2))) for _ in range(60)]
    rows = [(i, text + " you gribbling snarkwit" * 10 * (i % 2), i % 2) for i, text in enumerate(filler)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs)).collect()}
    assert min(scores[i] for i in range(1, 60, 2)) > 0.5 > max(scores[i] for i in range(0, 60, 2))
