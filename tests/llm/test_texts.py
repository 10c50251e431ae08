"""The text operators against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (
    bpe,
    byte_repeats,
    decontamination,
    fingerprints,
    language,
    lm_scoring,
    near_duplicates,
    repeats,
    token_files,
    url_filter,
    word_repeats,
)
from tessera.llm.texts import in_slices, tokenizer_file

PICK = random.Random(5)


def _prose(n: int, words: int = 400) -> str:
    return " ".join(f"w{PICK.randrange(words)}" for _ in range(n))


PASSAGE = _prose(90)
TEXTS = [
    None,
    "",
    " \n\t ",
    PASSAGE,
    PASSAGE,
    _prose(60) + " " + PASSAGE + " " + _prose(60),
    _prose(60) + " " + PASSAGE[30:] + " " + _prose(9),
    "same " * 70,
    "x same " + "same " * 90 + "y",
    "a" * 130,
    "é" * 60 + "a" * 70,
    _prose(3000),
    "one two three",
]


@pytest.fixture(autouse=True)
def own_seed():
    """Every test draws the same texts, whichever ran before."""
    PICK.seed(7)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"extra {i}") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, `n.hit` string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("false")


def _marked(tokenize, size: int = 50) -> dict:
    """Tokens of each text and which of them lie in windows of an earlier text."""
    seen, out = {}, {}
    for i, text in enumerate(TEXTS):
        tokens = tokenize(text or "")
        gone = [False] * len(tokens)
        for at in range(len(tokens) - size + 1):
            if seen.setdefault(tuple(tokens[at : at + size]), i) < i:
                gone[at : at + size] = [True] * size
        out[i] = [t for t, g in zip(tokens, gone, strict=True) if not g], sum(gone)
    return out


def test_repeated_words(docs, none):
    got = {r.doc_id: (r.kept, r.n_removed) for r in word_repeats.remove_repeated_words(docs).collect()}
    assert got == {i: (" ".join(kept), n) for i, (kept, n) in _marked(str.split).items()}
    assert word_repeats.remove_repeated_words(none).count() == 0


def test_repeated_bytes(docs, none):
    got = {r.doc_id: (bytes(r.kept), r.n_removed) for r in byte_repeats.remove_repeated_bytes(docs).collect()}
    assert got == {i: (bytes(kept), n) for i, (kept, n) in _marked(str.encode).items()}
    cut = byte_repeats.without_repeated_bytes(docs)
    assert cut.columns == docs.columns and 4 not in {r.doc_id for r in cut.collect()}
    assert byte_repeats.without_repeated_bytes(none).count() == 0


def test_texts_are_cut_by_one_python_worker(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE)], "item_id int, text string")
    for found in (
        byte_repeats.remove_repeated_bytes(docs),
        byte_repeats.without_repeated_bytes(docs),
        word_repeats.remove_repeated_words(docs),
        decontamination.remove_contamination(docs, items),
    ):
        last_stage = found._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
        assert last_stage.count("MapInArrow") + last_stage.count("ArrowEvalPython") == 1


def test_every_window_of_words_holds_a_symbol():
    for vocabulary in (1, 2, 3, 400):
        tokens = word_repeats.symbols(_prose(2000, vocabulary).encode())
        starts = np.arange(len(tokens.values) - 49)[:, None]
        assert ((tokens.start >= starts) & (tokens.stop <= starts + 50)).any(1).all()


def test_few_symbols_anchor_all_windows_of_words():
    tokens = word_repeats.symbols(_prose(3000).encode())
    assert 0 < len(tokens.name) < len(tokens.values) / 5


def test_columns_in_slices():
    seen = []

    def double(texts: pa.Array) -> pa.Array:
        seen.append(len(texts))
        return pc.binary_join_element_wise(texts, texts, "")

    texts = pa.array(["a" * 900_000, None, "b" * 900_000, "c" * 900_000, ""])
    assert in_slices(double)(texts).equals(double(texts)) and max(seen[:-1]) < len(texts)
    assert len(in_slices(double)(texts[:0])) == 0


def test_anchors_do_not_depend_on_the_texts_around():
    texts = [_prose(80).encode() for _ in range(5)]
    for read in (
        repeats.Reader(byte_repeats.anchors, len, b""),
        repeats.Reader(word_repeats.symbols, lambda text: len(text.split()), b" "),
    ):
        together = repeats._Windows(texts, read, 50)
        for i, text in enumerate(texts):
            alone, here = repeats._Windows([text], read, 50), together.doc == i
            assert len(alone.key) and (alone.key == together.key[here]).all()
            assert (alone.context == together.context[here]).all() and (alone.sides() == together.sides()[here]).all()


@pytest.mark.parametrize("block_words", [1, 1_000_000])
def test_decontamination(spark, docs, none, block_words):
    items = [(1, " ".join(PASSAGE.split()[20:60])), (2, "One, TWO three!"), (3, None), (4, ""), (None, "same same")]
    items = spark.createDataFrame(items, "item_id int, text string")
    judged = decontamination.judge_documents(docs, items, block_words=block_words)
    got = {r.doc_id: r.contamination for r in judged.collect()}
    assert got[0].n_words == got[2].n_words == 0
    assert (got[3].n_hit, got[3]["items"], got[12].n_hit, got[12]["items"]) == (40, ["1"], 3, ["2"])
    assert (got[7].n_hit, got[7]["items"], got[11].n_hit) == (70, [], 0)
    clean = decontamination.remove_contamination(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {0, 1, 2, 9, 10, 11}
    assert decontamination.remove_contamination(docs, items.filter("false")).count() == len(TEXTS)
    assert decontamination.remove_contamination(none, items).count() == 0


def test_bpe_is_that_of_the_library(spark):
    content = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    texts = [*TEXTS, "It's DON'T İstanbul ΣΟΦΟΣ 日本語 ① <|endoftext|>x < \x85 a\xa0b", "ab" * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in bpe.decode(bpe.encode(rows, content), content).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, tmp_path):
    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    token_files.write_tokens(docs, content, f"{tmp_path}/tokens")
    start = 0
    for r in token_files.read_tokens(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_bit_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, bits, 333, 999) == ids[333:999]).all()


def test_near_duplicate_groups(spark, docs, none):
    base = _prose(300).split()
    near = [" ".join(base[:i] + [f"edit{i}"] + base[i + 1 :]) for i in range(40)]
    more = spark.createDataFrame([(100 + i, t, "") for i, t in enumerate(near)], docs.schema)
    got = {r.doc_id: r.group for r in near_duplicates.near_duplicates(docs.union(more)).collect()}
    assert {got[100 + i] for i in range(40)} == {100}
    assert got[4] == 3 and all(got[i] == i for i in (0, 1, 2, 3, 5, 11, 12))
    kept = near_duplicates.one_of_each_group(docs.union(more).union(more))
    assert kept.filter("doc_id >= 100").count() == 1 and kept.columns == docs.columns
    assert near_duplicates.one_of_each_group(none).count() == 0


def test_near_duplicates_lose_no_link_in_large_buckets(spark, monkeypatch):
    # texts that differ in up to 30 of 300 places: some pairs are similar, others are not
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base, texts = _prose(300).split(), []
    for i in range(90):
        words = list(base)
        for at in PICK.sample(range(300), 4 + i % 12):
            words[at] = f"edit{i}"
        texts.append(" ".join(words))
    want = list(range(90))
    for i in range(90):
        for j in range(i):
            if want[i] != want[j] and near_duplicates.similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.group for r in near_duplicates.near_duplicates(rows).collect()}
    assert 1 < len(set(want)) < 90 and [got[i] for i in range(90)] == want


def test_near_duplicates_ignore_how_often_a_line_repeats(spark):
    texts = []
    for _ in range(10):
        line, rest = _prose(10), _prose(200)
        texts += [" ".join([line] * n + [rest]) for n in (100, 5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.group for r in near_duplicates.near_duplicates(rows).collect()}
    assert got == {i: i - i % 2 for i in range(20)}


def test_one_of_each_group_keeps_texts_whatever_their_id(spark):
    a, b, c, d = (_prose(80) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (2, c), (None, d), (None, d), (None, a), (3, None), (3, None), (None, None)]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string"))
    want = [(1, a), (2, b), (2, c), (None, d), (3, None), (None, None)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_one_of_each_group_stores_no_copy_of_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "new_location", lambda _, name: f"{tmp_path}/{name}")
    rows = [(i, random.Random(i).randbytes(20_000).hex()) for i in range(50)]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert kept.count() == 50
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < 500_000


def test_repeats_in_rows_without_an_id(spark):
    a, b = _prose(80), _prose(80)
    rows = spark.createDataFrame([(None, a), (7, a), (None, b), (None, b)], "doc_id bigint, text string")
    for found in (byte_repeats.remove_repeated_bytes(rows), word_repeats.remove_repeated_words(rows)):
        kept = [(r.doc_id, r.kept) for r in found.select("doc_id", F.col("kept").cast("string")).collect()]
        assert sorted(kept, key=str) == sorted([(None, ""), (7, a), (None, b), (None, "")], key=str)


def test_language_of_held_out_documents(spark, sf01):
    judged = language.document_languages(spark, sf01)
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))
    assert judged.filter("held_out").join(truth, "doc_id").agg(right).first()[0] > 0.95


def test_languages_of_odd_texts(spark, docs, none):
    plain = language.identify(docs, None).collect()
    assert {(r.lang_pred, r.score) for r in plain} == {("und", 0.0)}
    model = language.train(["the cat and the dog", "der hund und die katze"] * 20, ["en", "de"] * 20)
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert got[0] == got[1] == got[2] == "und" and got[12] in ("en", "de")
    assert language.with_known_language(none.withColumn("lang", F.lit("en"))).count() == 0
    assert language.with_known_language(docs.withColumn("lang", F.lit(None).cast("string"))).count() == len(TEXTS)


def test_scores_prefer_the_target(spark):
    good, bad = ["fine words " + _prose(50, 20) for _ in range(20)], [_prose(50) for _ in range(20)]
    rows = spark.createDataFrame(list(enumerate([*good, *bad, None])), "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score(rows, rows.filter("doc_id < 10")).collect()}
    assert got[40] is None
    assert min(got[i] for i in range(10, 20)) > max(got[i] for i in range(20, 40))


def test_scores_count_single_words_in_new_pairs(spark):
    # every pair of words is new, but the words of 10 and 11 are those of the target or of the others
    good, bad = ([f"{k}{i}" for i in range(40)] for k in "gb")
    texts = [" ".join(PICK.sample(words, 40)) for words in [good] * 5 + [bad] * 5]
    texts += [" ".join(words[::-3] + words[::-7]) for words in (good, bad)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score(rows, rows.filter("doc_id < 5")).collect()}
    assert got[10] > 0.3 > -0.3 > got[11]


def test_scores_do_not_depend_on_groups(spark, monkeypatch):
    rows = [(i // 2 if i < 8 else i, _prose(60, 50)) for i in range(30)] + [(None, _prose(9, 50)), (40, None)]
    rows = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = []
    for size in (10**9, 500):
        monkeypatch.setattr(lm_scoring, "GROUP_BYTES", size)
        got = lm_scoring.score(rows, rows.filter("doc_id < 10")).collect()
        assert len(got) == 28
        found.append({r.doc_id: (r.n_ngrams, r.score and round(r.score, 9)) for r in got})
    assert found[0] == found[1] and found[0][40] == (0, None) and found[0][0][0] == 122


def test_counts_as_bytes():
    for values in ([0, 0], [1, 255, 256], [2**47, 3]):
        assert lm_scoring._from_bytes(lm_scoring._to_bytes(np.array(values)), len(values)).tolist() == values


def test_fingerprints(spark, docs):
    prints = fingerprints.fingerprint(docs, ["doc_id"])
    got = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert got[0] == got[1] and got[3] == got[4] != got[11]
    following = {r.doc_id: r.next_text for r in fingerprints.with_next(docs).filter("not guest").collect()}
    assert following == {i: TEXTS[i - 1] or "" for i in range(len(TEXTS))}


def test_fingerprints_tell_likeness_closely(spark):
    # 200 pairs of texts that share half of all their words
    rows = [(i, " ".join(f"w{i}-{k}" for k in range(60)), " ".join(f"w{i}-{k}" for k in range(20, 80))) for i in range(200)]
    pairs = spark.createDataFrame(rows, "pair bigint, a string, b string")
    a, b = (fingerprints.fingerprint(pairs, ["pair"], c).withColumnRenamed("fingerprint", c) for c in "ab")
    error = F.sqrt(F.avg(F.pow(fingerprints.likeness("a", "b") - 0.5, 2)))
    assert a.join(b, "pair").agg(error).first()[0] < 0.08


def test_url_parts_and_rules(spark):
    urls = {
        "HTTPS://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/en/12": ("badexample.org", "/en/12", "org/", "allow"),
        "x://b.com/fr/://y": ("b.com", "/fr/://y", "com/fr/", "allow"),
        "http://org?x=/": ("org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    labelled = spark.createDataFrame([("http://x.net/", "allow")], "url string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, labelled).collect()}
    assert got == urls


def test_urls_that_repeat_leave_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LABELLED_URLS", 10)
    urls = [(f"http://{host}/{i}", v) for host, v in (("fine.net", "allow"), ("spam.info", "block")) for i in range(5)]
    labelled = spark.createDataFrame(urls * 10, "url string, verdict string")
    labelled.observe(Observation(), F.count("url").alias("n")).count()  # other users of the session may observe
    judged = url_filter.judge_urls(labelled.select("url").distinct(), labelled, rules=())
    assert {r.url: r.verdict for r in judged.collect()} == dict(urls)


def test_words_split_as_white_space():
    text = "a\x0bb c\x1cd\te\xa0f"
    assert word_repeats.remove_spans(text.encode(), []).split(" ") == re.split(r"[\x20\x09-\x0D]+", text)


def test_few_texts_move_to_be_compared(spark):
    texts = spark.range(20_000).selectExpr("id AS first", "string(id) AS text")
    wanted = spark.range(0, 20_000, 400).toDF("u")
    found = near_duplicates._wanted(texts, wanted)
    assert found.join(wanted, F.col("first") == F.col("u")).count() == 50 and found.count() < 60
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
