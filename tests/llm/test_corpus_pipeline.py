"""The corpus pipeline on small made-up documents: what each stage drops or changes, and the whole."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _documents(spark, root: str):
    pick = random.Random(3)
    english, german = (["the", "and", "with", "that", "house", "water"], ["der", "und", "mit", "dass", "haus", "wasser"])

    def prose(words: list[str], n: int) -> str:
        return " ".join(pick.choice(words) + pick.choice(["", "", "s", "er", "ing"]) * (i % 3) + str(i % 7 or "") for i in range(n))

    texts = [(prose(english, 150), "en") for _ in range(12)] + [(prose(german, 150), "de") for _ in range(12)]
    item = " ".join(f"question{i}" for i in range(20))
    passage = "a passage of many bytes that another document has as well, word for word, to its end"
    texts += [(texts[0][0], "en"), (f"{texts[1][0]} {passage}", "en"), (f"{prose(english, 90)} {passage}", "en"),
              (f"{prose(english, 400)} {item} {prose(english, 400)}", "en"), (item, "en"), (None, None), ("12 34", "en")]
    rows = [(i, text, lang, "made up", len(text or "")) for i, (text, lang) in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    return {i: text for i, text, *_ in rows}, item, passage


def test_stages_and_whole(spark, tmp_path):
    texts, item, passage = _documents(spark, str(tmp_path))
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert name == "encoding" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(texts) - set(kept["language"]) == {29, 30}  # no text, no letter
    assert len({0, 24} & set(kept["near-duplicates"])) == 1  # one of two copies
    assert sum(passage in text for text in kept["repeated-text"].values()) == 1
    assert item in kept["repeated-text"][27] and 28 not in kept["decontamination"]
    assert item not in kept["decontamination"][27] and len(kept["decontamination"][27]) > 2000
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id: r.text for r in whole.collect()} == kept["encoding"]
    assert all(r.ids and r.decoded for r in whole.filter("length(text) > 0").collect())
