"""The training-data operators against plain-Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm import huffman, jaccard
from keelson.llm.decontaminate import ItemIndex, benchmark_matches
from keelson.llm.exact_dedup import exact_duplicates
from keelson.llm.jaccard import bands_and_rows, components, similar_documents
from keelson.llm.language import learn_profiles, predict_language
from keelson.llm.mixing import mix_sources
from keelson.llm.pii import luhn, personal_data
from keelson.llm.preferences import format_preferences
from keelson.llm.quality import features, quality_scores
from keelson.llm.token_store import token_round_trip
from keelson.llm.tokenize import WordTokenizer
from keelson.llm.urls import judge_urls
from keelson.llm.words import word_hashes

WORDS = [f"w{k}" for k in range(400)]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _text(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Different texts, near and exact copies, and null, empty, blank and very long ones."""
    near = _text(1).split()
    near[-1] = "other"
    return [_text(1), " ".join(near), _text(1), _text(1).upper().replace(" ", "\n"), _text(2), None, "", " \t\n", "one two", "É é <|endoftext|>", _text(3, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "x", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score long").repartition(3)


def test_token_store_gives_back_every_id(docs, texts):
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    found = {r.doc_id: r for r in token_round_trip(docs, TOKENIZER, 2).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_each_different_word_is_encoded_once():
    tokenizer, asked = WordTokenizer(Path(TOKENIZER).read_text(encoding="utf-8")), []
    find = tokenizer.letters.find
    tokenizer.letters.find = lambda word: asked.append(word) or find(word)
    for _ in range(2):
        tokenizer.encode(pa.array(["Red, green red", "green (blue) RED. red!"] * 50))
    assert sorted(filter(None, asked)) == ["green", "red"]


@pytest.mark.parametrize("most_bytes", [0, 1 << 24])
def test_words_are_encoded_as_in_their_text(most_bytes):
    latin = "".join(map(chr, range(0xA0, 0x100)))
    odd = [
        " ".join(latin), latin, "J\u030c j\u030c E\u0301", "ΟΔΟΣ Σ İI Ÿ Μ µ", "a\x1cb\x85c\xa0d\u3000e", "it's IT'S, 'll we'll' x''", "a1b2, 3.14!?",
        "up<|endoftext|>down <|ENDOFTEXT|> <| |>", "漢字 かな 漢字。", "word " * 3 + "x" * 500, "...", "", None,
    ]
    whole = Tokenizer.from_file(TOKENIZER)
    expected = [np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u2").tobytes() for t in odd]
    tokenizer = WordTokenizer(Path(TOKENIZER).read_text(encoding="utf-8"), most_bytes=most_bytes)
    for first in (0, 5, 0):
        assert tokenizer.encode(pa.array(odd)[first:]).to_pylist() == expected[first:]


def test_codes_stay_within_their_limit():
    counts = np.array([1 << min(k, 50) for k in range(60)])
    lengths = huffman.code_lengths(counts, 8)
    assert lengths.max() <= 8 and sum(2.0 ** -lengths.astype(float)) == 1


@pytest.mark.parametrize("symbols", [1, 2, 65_536, 65_537, 70_000, 300_000])
def test_coded_ids_survive_for_vocabularies_of_any_size(symbols):
    rng = np.random.default_rng(symbols)
    ids = np.concatenate([rng.permutation(symbols), rng.zipf(1.3, 50_000) % symbols]).astype(np.int64)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=symbols))
    data, blocks = huffman.encode(ids, huffman.canonical_codes(lengths), lengths)
    bits = blocks.astype(np.int64)
    counts = np.minimum(huffman.BLOCK, len(ids) - huffman.BLOCK * np.arange(len(bits)))
    back = huffman.decode(np.frombuffer(data, np.uint8), np.cumsum(bits) - bits, counts, huffman.decoding_table(lengths))
    assert np.array_equal(back, ids)


def test_similar_documents_match_all_pairs(docs, texts):
    def ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}

    sets = [ngrams(t) for t in texts]
    linked = [[a != b and len(x & y) >= 0.8 * len(x | y) for b, y in enumerate(sets)] for a, x in enumerate(sets)]
    found = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert [found[k].n_links for k in range(len(texts))] == [sum(row) for row in linked]
    assert [found[k].class_id for k in range(4)] == [0] * 4 and found[4].class_id == 4
    bands, rows = bands_and_rows(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99


def test_many_short_near_copies_are_compared_in_small_blocks(spark, monkeypatch):
    compare = jaccard._verify(0.8)

    def bounded(group):
        assert len(group) <= 200, "too many sets in one task"
        return compare(group)

    monkeypatch.setattr(jaccard, "BLOCK_SETS", 50, raising=False)
    monkeypatch.setattr(jaccard, "_verify", lambda similarity: bounded)
    docs = spark.createDataFrame([(k, f"{_text(1, 40)} end{k}") for k in range(400)], "doc_id long, text string")
    found = similar_documents(docs).collect()
    assert len(found) == 400 and {(r.class_id, r.n_links) for r in found} == {(0, 399)}


def test_texts_without_candidates_are_not_shuffled(spark, monkeypatch, capsys):
    """Also where Spark can't broadcast the ids of the texts to compare."""
    read, passed = jaccard._sets, []

    def noted(docs, n):
        docs.explain()
        passed.extend(r.doc_id for r in docs.collect())
        return read(docs, n)

    monkeypatch.setattr(jaccard, "_sets", noted)
    docs = spark.createDataFrame([(k, _text(k if k > 1 else 0) + " end" * k) for k in range(300)], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {r.doc_id: r.class_id for r in similar_documents(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == {k: k if k != 1 else 0 for k in range(300)}
    assert {0, 1} <= set(passed) and len(passed) < 30
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_components_of_paths_hubs_and_loops(spark):
    path = [(k, k + 1) for k in range(10, 30)]
    edges = path + [(99, k) for k in range(40, 60)] + [(40, 200), (200, 201), (201, 40), (7, 7), (10, 11)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "node long, other long")).collect()}
    assert found == {k: 10 for k in range(11, 31)} | {k: 40 for k in [*range(41, 60), 99, 200, 201]}
    assert components(spark.createDataFrame([], "node long, other long")).count() == 0


def test_similar_documents_without_ids(spark):
    docs = spark.createDataFrame([(None, f"{_text(1)} a"), (None, f"{_text(1)} b"), (3, f"{_text(1)} c"), (4, _text(2))], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.class_id, r.n_links) for r in similar_documents(docs).collect())
    assert found == [(0, 3, 2), (0, 3, 2), (3, 3, 2), (4, 4, 0)]


def test_exact_duplicates_match_a_plain_grouping(docs, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for r in exact_duplicates(docs).collect():
        group = [k for k, t in enumerate(plain) if t == plain[r.doc_id]]
        keep = min(group, key=lambda k: (-len(texts[k] or ""), k))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def test_changed_benchmark_items_are_found(spark):
    items = [(k, _text(100 + k, 30)) for k in range(20)] + [(98, None), (99, "")]
    rows = [(k, f"{_text(500 + k)} {' '.join(t.split()[:12] + ['new'] + t.split()[13:])} {_text(900 + k)}") for k, t in items[:20]]
    docs = spark.createDataFrame([*rows, (50, _text(7)), (51, None), (52, "")], "doc_id long, text string")
    found = {r.doc_id: [(m.item_id, m.edits) for m in r.matches] for r in benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert sum(found[k] == [(k, 1)] for k in range(20)) >= 19
    assert found[50] == found[51] == found[52] == []


@pytest.mark.parametrize("size", [5, 8, 16, 17, 31, 32])
def test_items_with_all_allowed_edits_are_found(size):
    """Words are replaced in the middle of equal parts of the item, or anywhere."""
    edits, rng = size // 5, np.random.default_rng(size)
    items, docs = [_text(1000 + k, size) for k in range(200)], []
    for k, item in enumerate(items):
        words = item.split()
        for n, place in enumerate([size * (2 * e + 1) // (2 * edits) for e in range(edits)] if k % 2 else rng.choice(size, edits, replace=False)):
            words[place] = f"new{n}"
        docs.append(f"{_text(5000 + k)} {' '.join(words)} {_text(9000 + k)}")
    index = ItemIndex(list(range(200)), items, 0.8, 0.99)
    found = {(row, number) for row, number, _ in index.search(*word_hashes(pa.array(docs, pa.large_string())))}
    assert sum((k, k) in found for k in range(200)) >= 0.98 * 200


def test_words_of_scripts_with_and_without_spaces():
    """Each text has the words of the plain one beside it, which has spaces between them."""
    same = {"我们,today。明天": "我 们 today 明 天", "ราคา5": "ร า ค า 5", "カナ、é": "カ ナ é", "नमस्ते।भारत": "नमस्ते भारत", "سلام،دنیا؟": "سلام دنیا", "𠀀𠀁x": "𠀀 𠀁 x", "Ça—va…": "ça va"}
    words, at = word_hashes(pa.array([*same, *same.values()]))
    lists = [words[a:b].tolist() for a, b in zip(at[:-1], at[1:])]
    assert lists[: len(same)] == lists[len(same) :]
    assert [len(x) for x in lists[: len(same)]] == [len(x.split()) for x in same.values()]


def test_leaks_and_near_copies_in_a_script_without_spaces(spark):
    """The texts are made-up rows of Chinese characters without meaning."""
    text = lambda seed, n: "".join(map(chr, np.random.default_rng(seed).integers(0x4E00, 0x9000, n)))
    item, long = text(1, 20), text(2, 200)
    docs = spark.createDataFrame([(1, f"{text(3, 50)}{item}。{text(4, 50)}"), (2, long), (3, long[:-1] + "一")], "doc_id long, text string")
    found = {r.doc_id: [m.item_id for m in r.matches] for r in benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert found == {1: [7], 2: [], 3: []}
    assert {r.doc_id: r.class_id for r in similar_documents(docs).collect()} == {1: 1, 2: 2, 3: 2}


def test_held_out_language_and_quality(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    guess = predict_language(docs.where("doc_id % 5 = 0"), learn_profiles(docs.where("doc_id % 5 != 0")))
    assert guess.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    known = docs.join(labels, "doc_id").withColumn("label", F.col("quality"))
    scored = quality_scores(known.where("doc_id % 3 = 1"), known.where("doc_id % 3 != 1"))
    assert scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.93
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {r.lang_pred for r in predict_language(odd, learn_profiles(docs)).collect()} == {"und"}


def test_a_rare_label_still_counts(spark):
    """Three bad texts among 6000 good ones; the bad ones are runs of signs."""
    good = [(_text(k, 8), 1) for k in range(6000)]
    labelled = spark.createDataFrame([*good, *((f"$$$ %%% {k} ### !!!", 0) for k in range(3))], "text string, label int")
    docs = spark.createDataFrame([("$$$ %%% 9 ### !!!", "own"), (_text(7000, 8), "own"), (None, "own"), ("", "own")], "text string, score string")
    bad, fine, *empty = [r.quality for r in quality_scores(docs, labelled, result="quality").collect()]
    assert bad < fine and empty[0] == empty[1]


def test_quality_features_do_not_depend_on_neighbours():
    texts = ["a", "bc", "", "def g", "é", "h"]
    found, at = features(pa.array(texts, pa.large_string()))
    for k, text in enumerate(texts):
        assert found[at[k] : at[k + 1]].tolist() == features(pa.array([text], pa.large_string()))[0].tolist()


def test_mixing_meets_its_targets(spark):
    rows = [(k, _text(k, 20), "big" if k % 10 else "small") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, weight double")
    found = {r.source: r.n for r in mix_sources(docs, targets).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert found["small"] == pytest.approx(2000, rel=0.1) and found["big"] == pytest.approx(2000, rel=0.1)
    assert mix_sources(docs.limit(0), targets).count() == 0


def test_url_rules_and_null_addresses(spark):
    urls = ["http://A.example.com/en/1?x", "https://www.example.com/en/2", "http://b.net/es/3", "no address", None, "http://c.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[1][2:] == ("www.example.com/en/", "allow") and found[2][2:] == ("net/es/", "block")
    assert found[3] == found[4] == ("", "", None, "allow") and found[5] == ("c.org", "", None, "allow")


def test_labelled_pages_decide_on_unlabelled_ones(spark):
    urls = [(f"http://a.org/{part}/{k}", bad if k < 30 else None) for part, bad in (("ads", 1), ("news", 0), ("new", None)) for k in range(40)]
    pages = spark.createDataFrame(urls, "url string, bad int")
    found = {(r.url.split("/")[3], r.verdict) for r in judge_urls(pages, []).collect()}
    assert found == {("ads", "block"), ("news", "allow"), ("new", "allow")}
    deep = spark.createDataFrame([(f"http://a.org/2024/05/12/x/y/{part}/{k}", bad) for part, bad in (("ads", 1), ("news", 0)) for k in range(40)], "url string, bad int")
    assert {(r.url.split("/")[8], r.verdict) for r in judge_urls(deep, []).collect()} == {("ads", "block"), ("news", "allow")}


def test_personal_data_spans(spark):
    """Addresses and numbers are made up for this test."""
    text = "é a.b@mail.example.com 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111 +1 (555) 555-0100"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.base_spans] for r in personal_data(docs).collect()}
    assert luhn("4111111111111111") and found[2] == found[3] == []
    assert found[1] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]


def test_preferences_share_their_prompt(spark):
    """The chat turns are made up for this test."""
    turn = "array<struct<role: string, text: string>>"
    a, b, c = ("user", "Hi"), ("assistant", "Yes"), ("assistant", "No")
    pairs = spark.createDataFrame([(1, [a, b], [a, c]), (2, [a, b], [a, b]), (3, None, [a])], f"id long, chosen {turn}, rejected {turn}")
    found = {r.id: r for r in format_preferences(pairs).collect()}
    assert found[1].prompt_turns == 1 and "Hi" in found[1].prompt
    span = found[1].chosen.trained[0]
    assert found[1].chosen.text[span.start : span.end] == "Yes<|im_end|>\n"
    assert found[2].chosen.text == found[2].rejected.text == "" and found[3].chosen.text == ""
