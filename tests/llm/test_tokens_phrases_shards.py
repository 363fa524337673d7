"""Token alignment, phrase mining and sharding, against brute-force versions on small made-up corpora."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from comptoir.llm import alignment, collocations, queries, sharding
from comptoir.llm.piece_ids import PieceEncoder, byte_bpe, sentence_pieces

PARTS = [" ", " ", "  ", "a", "b", "the", "ing", "\n", "\t", "\x1c", "\x00", "é", "中", "😀", "<|endoftext|>", "<s>", "'s", "12",
         "!", "...", " ", "▁", "\r\n", "<0x41>", "walk", "ﬁ"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(count: int, longest: int = 30) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder whose documents have odd, null, empty and repeated texts."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [*odd_texts(300), None, "", "x" * 3000, "a  b\n\n c", "it's 12 ok?!", *["the walk to New York"] * 120, *["New York, the walk"] * 80]
    rows = [(k, text, [None, "en", "fr"][k % 3]) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("special", [True, False])
def test_pieces_encode_as_in_their_text(special):
    from tokenizers import Tokenizer

    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = not special
    encoder, texts = PieceEncoder(byte_bpe(vocabulary, special), held=100_000), odd_texts(3000)
    for low in range(0, len(texts), 500):  # the encoder forgets pieces on the way
        some = texts[low:low + 500]
        (ids, counts), = encoder.encode(some)
        assert ids.tolist() == [i for text in some for i in library.encode(text, add_special_tokens=False).ids]
        assert counts.sum() == len(ids) and len(counts) == len(some)


def test_sentence_pieces_encode_as_in_their_text():
    from sentencepiece import SentencePieceProcessor

    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = [text for text in odd_texts(3000) if text and "▁" not in text]
    (ids, _), = PieceEncoder(sentence_pieces(model)).encode([" " + text for text in texts])
    assert ids.tolist() == [i for one in SentencePieceProcessor(model_proto=model).encode(texts) for i in one]


def test_alignment_matches_common_token_ends(spark, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_file, b_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a_library, b_library = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_library.encode_special_tokens = True
    with open(a_file, encoding="utf-8") as file:
        a_bytes = alignment.byte_bpe_bytes(file.read())

    def b_bytes(number: int) -> bytes:
        piece = b_library.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def ends(tokens: list[bytes]) -> dict[int, int]:
        return {sum(map(len, tokens[:k + 1])): k for k in range(len(tokens))}

    links, expected = defaultdict(list), {}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    for row in docs:
        a = a_library.encode(" " + row["text"], add_special_tokens=False).ids if row["text"] else []
        b = b_library.encode(row["text"]) if row["text"] else []
        a_tokens, b_tokens = [a_bytes[k] for k in a], list(map(b_bytes, b))
        if not row["text"] or not b"".join(a_tokens) == b"".join(b_tokens) == (" " + row["text"]).encode():
            a, b, a_tokens, b_tokens = [], [], [], []
        a_ends, b_ends, groups, low = ends(a_tokens), ends(b_tokens), [], (0, 0)
        for end in sorted(a_ends.keys() & b_ends.keys()):
            high = a_ends[end] + 1, b_ends[end] + 1
            groups.append(",".join(map(str, a[low[0]:high[0]])) + "|" + ",".join(map(str, b[low[1]:high[1]])))
            links[row["doc_id"]].append((a[high[0] - 1], b[high[1] - 1]))
            low = high
        expected[row["doc_id"]] = [len(a), len(b), len(groups), len(groups),
                                   hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""]
    times = Counter(pair for some in links.values() for pair in some)
    best = defaultdict(int)
    for (_, b), count in times.items():
        best[b] = max(best[b], count)
    found = queries.token_alignment(spark, folder).collect()
    assert len(found) == len(docs) and any(row["n_a"] > row["n_groups"] for row in found)
    for row in found:
        some = links[row["doc_id"]]
        assert [row[name] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")] == expected[row["doc_id"]]
        assert row["n_best"] == sum(times[pair] == best[pair[1]] for pair in some)
        assert row["count_sum"] == sum(times[pair] for pair in some)


def counted_phrases(rows: list, least: int) -> dict:
    """(lang, phrase) with a, l, r, n and score, by counting everything."""
    times, words = Counter(), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            some = re.findall(r"[^\x20\x09]+", piece)
            words[language] += len(some)
            times.update((language, tuple(some[k:k + size])) for size in range(1, 6) for k in range(len(some) - size + 1))
    frequent = {key: count for key, count in times.items() if len(key[1]) > 1 and count >= least}
    inside = {(language, phrase[k:k + size]) for (language, phrase), count in frequent.items() for size in range(2, len(phrase))
              for k in range(len(phrase) - size + 1) if count >= frequent[language, phrase[k:k + size]]}
    found = {}
    for (language, phrase), a in frequent.items():
        if (language, phrase) not in inside:
            cuts = [(times[language, phrase[:k]], times[language, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1000 * a * words[language] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[language, " ".join(phrase)] = a, l, r, words[language], score
    return found


@pytest.mark.parametrize("held", [collocations.HELD, 50])
def test_phrases_match_a_count_of_everything(spark, held):
    draw = random.Random(3)
    words = ["a", "B", "c", "d'e", "élan", "new york", "x", "Z1", "a b c", "state of the art now"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n"]) for _ in range(15))
    rows = [(draw.choice(["en", None, "fr", ""]), text()) for _ in range(800)] + [("en", None), ("xx", ""), ("en", "the end")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    expected = counted_phrases(rows, 20)
    mined = collocations.mine_phrases(docs, 20, in_memory=held)
    assert {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in mined.collect()} == expected
    best = {(r["lang"], r["rank"]): r["phrase"] for r in collocations.best_phrases(mined, 5).collect()}
    for language in ("en", "und", "fr", ""):
        order = sorted((-v[4], -v[0], phrase.encode()) for (lang, phrase), v in expected.items() if lang == language)
        assert [best[language, k + 1].encode() for k in range(5)] == [phrase for _, _, phrase in order[:5]]


def test_a_trie_that_bursts_counts_alike():
    draw = random.Random(1)
    phrases = [bytes(draw.choices(range(3), k=1)) * 8 + bytes(draw.choices(range(9), k=8 * size)) for size in (1, 2, 4) for _ in range(2000)]
    trie = collocations.PhraseTrie(burst=10)
    assert trie.add(phrases[:3000]) + trie.add(phrases[3000:]) == len(set(phrases))
    spilled = list(trie.spill())
    assert dict(spilled) == Counter(phrases) and spilled == sorted(spilled)


def test_phrases_of_a_corpus(spark, folder):
    found = [r.asDict() for r in queries.phrase_collocations(spark, folder).collect()]
    expected = counted_phrases([(r["lang"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()], 100)
    assert {(r["lang"], r["phrase"]): tuple(r[k] for k in "alrn") + (r["score"],) for r in found} == expected


def test_shards_hold_every_row_once_in_random_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("shard", F.lit("clash"))
    docs = docs.unionByName(docs.limit(40)).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    written = sharding.write_shards(docs, shards=7, bucket_bytes=1000)
    rows = written.collect()
    key = lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "", r["lang"] or "")
    assert sorted(map(key, rows)) == sorted(map(key, docs.collect()))
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert sorted(slots) == list(range(7)) and all(sorted(some) == list(range(len(some))) for some in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    place = {(r["shard"], r["slot"]): r["doc_id"] for r in rows}
    again = {(r["shard"], r["slot"]): r["doc_id"] for r in sharding.write_shards(docs.repartition(3), 7, bucket_bytes=1000).collect()}
    other = {(r["shard"], r["slot"]): r["doc_id"] for r in sharding.write_shards(docs, 7, seed=1, bucket_bytes=1000).collect()}
    assert place == again and place != other


def test_shards_of_a_corpus(spark, folder):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.shuffled_shards(spark, folder).collect()
    assert len(found) == len(texts) and {r["law"] for r in found} == {"rows"} and {r["grown_shard"] for r in found} == {None}
    for row in found:
        data = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    a_file, b_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert alignment.rate_links(alignment.align_tokens(nothing, a_file, b_file), b_file).count() == 0
    assert collocations.best_phrases(collocations.mine_phrases(nothing), 5).count() == 0
    assert sharding.write_shards(nothing).count() == 0
