"""Operations on documents, against plain brute-force versions on small made-up corpora."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from comptoir.llm import (boosted_trees, decontamination, jaccard_join, licenses, mixing, quality, repeated_passages,
                          token_files)
from comptoir.llm.components import components
from comptoir.llm.shingles import shingle_set
from comptoir.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, size string, start string, component string, plan string, copies string"


def made_up_texts(seed: int = 3, count: int = 120) -> list:
    """Invented words with copies, edited copies, shared passages, odd and very long texts."""
    draw = random.Random(seed)
    words = [("".join(draw.choices("abcdeéß", k=draw.randint(2, 6)))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=draw.randint(5, 200))) for _ in range(count)]
    passage = " ".join(draw.choices(words, k=40))
    for k in range(0, count, 5):
        edited = texts[k].split()
        edited[draw.randrange(len(edited))] = "Edited"
        texts += [texts[k], " ".join(edited), texts[k + 1] + "\n" + passage, passage + " " + texts[k + 2]]
    return texts + [None, "", " \n", "a <|endoftext|> b", "one", "ONE", "a b c", "ha " * 300, "x" * 2000, " ".join(draw.choices(words, k=20_000))]


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents with columns whose names the operations use themselves."""
    rows = [(3 * k, text, None, [None, "b", "a", "a", "a"][k % 5], "x", "y", "z", "p", "q") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def rows_by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(0, 60)]
    links = spark.createDataFrame(chain + [(100, k) for k in range(101, 140)] + [(7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(61)}, **{k: 100 for k in range(100, 140)}}


@pytest.mark.parametrize("width, similar", [(4, (85, 100)), (5, (80, 100))])
def test_near_duplicates_match_all_pairs(corpus, width, similar):
    found = rows_by_id(jaccard_join.near_duplicates(corpus, width, similar))
    sets = {}
    for row in corpus.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        sets[row["doc_id"]] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    component = {d: d for d in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and similar[1] * both >= similar[0] * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    assert {d: r["component_id"] for d, r in found.items()} == component
    assert {d: r["n_shingles"] for d, r in found.items()} == {d: len(s) for d, s in sets.items()}


def test_near_duplicates_of_many_copies_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 300)
    base = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(base[:k % 50] + [f"edit{k}"] + base[k % 50 + 1:])) for k in range(40)] + [(None, "w1 w2"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.near_duplicates(docs, 1, (90, 100)).collect()
    assert len(found) == 42 and {r["component_id"] for r in found} == {0, None}
    assert jaccard_join.keep_first(docs, 1, (90, 100)).count() == 3


def test_subsets_of_documents_travel_in_packs():
    """Their shuffle takes far fewer rows than there are subsets."""
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=300)) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": texts})
    subsets = sum(len(jaccard_join.subset_keys(shingle_set(text, 5), (80, 100))) for text in texts)
    assert sum(rows.num_rows for rows in jaccard_join._describe(5, (80, 100))([batch])) < subsets / 10


def test_copies_make_no_rows_with_subsets(spark, monkeypatch):
    """A copy is linked to its original once, not again for each of their subsets."""
    met = []
    monkeypatch.setattr(jaccard_join, "materialize", lambda rows, name: met.append(kept := materialize(rows, name)) or kept)
    text = " ".join(f"w{k}" for k in range(300))
    docs = spark.createDataFrame([(k, text) for k in range(8)], "doc_id long, text string").repartition(8, "doc_id")
    assert {r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()} == {0}
    assert met[0].count() == 8


@pytest.mark.parametrize("meeting", [repeated_passages.MEETING, 8, 1])
def test_repeated_bytes_match_a_scan(corpus, meeting):
    found = rows_by_id(repeated_passages.remove_repeats(corpus, meeting=meeting))
    seen = set()
    for row in sorted(corpus.collect(), key=lambda r: r["doc_id"]):
        data = (row["text"] or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        assert found[row["doc_id"]]["kept"] == bytes(np.frombuffer(data, np.uint8)[~gone]), row["doc_id"]


def test_a_passage_after_differing_texts_is_spread(spark):
    """No task has to hold the strings at the edge of a passage that stands in every document."""
    draw = random.Random(4)
    passage = "".join(draw.choices("abcdefgh ", k=300))
    rows = [(k, "".join(draw.choices("abcdefgh ", k=150)) + passage) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    met = repeated_passages.meeting_stretches(docs, meeting=50).where("text is not null")
    assert met.groupBy("key").agg(F.count_distinct("text").alias("texts")).agg(F.max("texts")).first()[0] <= 50
    removed = {r["doc_id"]: r["removed"] for r in repeated_passages.remove_repeats(docs, meeting=50).collect()}
    assert removed.pop(0) == [] and all(spans[-1]["high"] == 450 and spans[-1]["low"] <= 150 for spans in removed.values())


def test_an_anchor_over_several_shards(monkeypatch):
    monkeypatch.setattr(repeated_passages, "_SHARD", 300)
    shards = repeated_passages._Shards(10)
    texts = [b"0123456789abcdef%d" % k for k in range(100, 140)]
    for k, text in enumerate(texts):
        shards.add(5, k, 0, text)
    shards.settle()
    covered = {d: (low, high) for d, low, high in shards.found}
    assert 0 not in covered and len(covered) == 39 and all(span[0] == 0 and span[1] >= 16 for span in covered.values())


def test_tied_ranks_are_equal_prefixes():
    data = np.frombuffer(("abab" * 40 + "xyz" + "abab" * 30).encode(), np.uint8)
    rank, text = repeated_passages.tied_ranks(data, 20), data.tobytes()
    for i in range(0, len(data) - 20, 3):
        for j in range(0, len(data) - 20, 7):
            a, b = text[i:i + 20], text[j:j + 20]
            assert (rank[i] == rank[j], rank[i] < rank[j]) == (a == b, a < b)


@pytest.mark.parametrize("set_limit", [50_000, 1])
def test_leaks_match_a_scan(spark, corpus, set_limit):
    texts = [r["text"] for r in corpus.orderBy("doc_id").limit(4).collect()]
    items = [(1, texts[0]), (2, " ".join(texts[1].split()[:4]) if len(texts[1].split()) > 3 else "one"), (3, "ONE"), (4, ""), (None, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {tuple(w[k:k + 10]) for _, t in items for w in [cut(t)] if w for k in range(max(1, len(w) - 9))}
    found = rows_by_id(decontamination.find_leaks(corpus, benchmark, set_limit=set_limit)
                       .withColumn("hit", decontamination.words_hit(F.col("leaks"))))
    clean = rows_by_id(decontamination.remove_passages(corpus, benchmark, set_limit=set_limit))
    for row in corpus.collect():
        words = cut(row["text"])
        hit = {k + i for w in windows for k in range(len(words)) if tuple(words[k:k + len(w)]) == w for i in range(len(w))}
        assert (found[row["doc_id"]]["n_words"], found[row["doc_id"]]["hit"]) == (len(words), len(hit))
        assert cut(clean[row["doc_id"]]["text"]) == [w for k, w in enumerate(words) if k not in hit]
    assert decontamination.remove_documents(corpus, benchmark.limit(0)).count() == corpus.count()


def test_mix_meets_its_targets(corpus):
    mixed = mixing.mix_sources(corpus, (1, 2, 3)).collect()
    assert len(mixed) == corpus.count()
    by_source = {}
    for r in mixed:
        by_source.setdefault(r["source"], []).append(r)
    total = sum(r["size"] for r in mixed)
    assert abs(sum(rows[0]["target"] for rows in by_source.values()) - total) < 1e-6 * total
    for rows in by_source.values():
        taken, longest = sum(r["size"] * r["copies"] for r in rows), max(r["size"] for r in rows)
        assert abs(taken - rows[0]["target"]) <= longest and max(r["copies"] for r in rows) <= 3
        assert rows[0]["target"] <= 3 * rows[0]["source_size"] + 1e-6


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 10), ("empty", 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (3, 1, 1)).collect()}
    assert found == {"a": 30.0, "b": 960.0, None: 30.0, "empty": 0.0}


def test_token_files_round_trip(corpus, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(corpus, path, str(tmp_path / "tokens"))
    found, at = rows_by_id(token_files.read_token_files(files)), 0
    tokenizer = Tokenizer.from_file(path)
    for row in sorted(corpus.collect(), key=lambda r: r["doc_id"]):
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[row["doc_id"]]["start"], bytes(found[row["doc_id"]]["ids"])) == (at, ids.tobytes())
        at += len(ids)
    with open(files.orderBy("shard").first()["path"], "rb") as file:
        one = token_files.TokenFile(file)
        assert [d for d, _, _ in one.read([3, 0])] == [0, 3]


def test_quality_on_unseen_documents(spark):
    draw = random.Random(1)
    good = lambda: " ".join(draw.choices(["the", "house", "walks", "green.", "And", "reads", "over"], k=60))
    bad = lambda: " ".join([draw.choice(["BUY", "NOW"])] * 60) + "!!!"
    rows = [(k, good() if k % 2 else bad(), k % 2) for k in range(400)] + [(900, None, None), (901, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    trees = quality.fit(docs.select("doc_id", "text"), docs.where("doc_id < 200 or doc_id >= 900").select("doc_id", "quality"))
    scores = rows_by_id(docs.withColumn("score", quality.quality_score(F.col("text"), trees)))
    assert all((r["score"] > 0.7) == r["quality"] for d, r in scores.items() if 200 <= d < 400)
    assert all(0 <= r["score"] <= 1 for r in scores.values())
    assert quality.fit(docs, docs.select("doc_id", "quality").limit(0)).score(np.zeros((1, 1)))[0] == 0.5


def test_repeated_documents_stay_within_the_training_rows(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(boosted_trees, "train", lambda statistics, target: fitted.append((len(statistics), sorted(target))))
    docs = spark.createDataFrame([(k % 4, f"text {k % 4}") for k in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1), (2, 1), (3, 0)], "doc_id long, quality int")
    quality.fit(docs, labels)
    quality.fit(docs, labels, rows=2)
    assert fitted[0] == (5, [0, 0, 1, 1, 1]) and fitted[1][0] == 2


def test_trees_need_both_labels():
    assert boosted_trees.train(np.zeros((5, 2)), np.ones(5)).score(np.zeros((1, 2)))[0] > 0.8


def test_licenses_are_found_in_place(spark):
    texts = {1: "Under the MIT License. See Apache-License, mit license", 2: None, 3: "",
             4: "x " * 50 + "Permission is hereby granted, free of charge, to any person obtaining a copy of that software",
             5: "licensed under CC BY-NC 4.0", 6: "mit and license", 7: "GNU General Public License"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, found string")
    found = {d: sorted((f["label"], f["start"]) for f in r["found"]) for d, r in rows_by_id(licenses.scan_licenses(docs)).items()}
    assert found == {1: [("apache", 5), ("mit", 2), ("mit", 7)], 2: [], 3: [], 4: [("mit", 50)], 5: [("cc-by-nc", 0)], 6: [], 7: [("gpl", 1)]}


def test_empty_tables(spark, corpus):
    nothing = corpus.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert jaccard_join.near_duplicates(nothing).count() == 0
    assert repeated_passages.remove_repeats(nothing).count() == 0
    assert mixing.take_mix(nothing).count() == 0
    assert licenses.scan_licenses(nothing).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(nothing, path)).count() == 0
