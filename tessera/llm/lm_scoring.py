"""Document scores by cross-entropy difference.

Two models give each word a probability after the one before: one learns from
a target set of good documents, one from all documents. Both mix the counts of
word pairs with those of single words, and share the vocabulary. A document's
score is its loss per word under the background model minus that under the
target model: the higher, the more it resembles the target. Its own words are
left out of the counts it is scored with.

Documents are counted in groups, and each group sends every word and pair once,
by shares of the range of their hashes. It gets the counts of all documents back
in the same order, without the words, and scores its documents with them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rolling import mix, word_hashes
from tessera.llm.texts import packed, table, unpacked
from tessera.operators.storage import new_location

#: Added to every background count of a word, and the weight of single words among the words
#: that follow another. The target gets its share of both by documents, which makes what
#: neither model has seen equally likely in both.
SMOOTHING, SINGLE_WORDS = 0.5, 20.0
#: Bytes of text in a group of documents, on average.
GROUP_BYTES = 8_000_000
#: Stands before the first word of a text and after its last one.
_EDGE = np.uint64(0x5851F42D4C957F2D)
#: Bits of a key: those of a hash, and the lowest one tells single words from pairs.
_KEY_BITS = 48


def _keys(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """For each word and the end of a text: its key, and that of it and the word before, which the end is for the first."""
    words = word_hashes(np.frombuffer(text or b"", np.uint8))
    words = np.append(words, _EDGE) if len(words) else words
    before = np.roll(words, 1)
    pairs = mix(mix(before) * np.uint64(3) + words)
    cut = np.uint64(64 - _KEY_BITS)
    return words >> cut | np.uint64(1), pairs >> cut & ~np.uint64(1)


class _Document(NamedTuple):
    """A document's distinct keys, how often it has them, and which are each word, the one before, and both."""

    doc_id: int | None
    in_target: bool
    kinds: np.ndarray
    own: np.ndarray
    at: tuple[np.ndarray, np.ndarray, np.ndarray]


def _documents(rows: pa.Table) -> list[_Document]:
    """The documents of a group; rows that only mark a doc_id tell which are in the target."""
    target, texts = set(), {}
    for doc_id, marks, text in zip(rows["doc_id"].to_pylist(), rows["marks"].to_pylist(), unpacked(rows["text"]), strict=True):
        if marks:
            target.add(doc_id)
        else:
            texts.setdefault(doc_id, []).append(text)
    found = []
    for doc_id, parts in texts.items():
        words, pairs = zip(*map(_keys, parts), strict=True)
        kinds, at, own = np.unique(np.concatenate([*words, *pairs]), return_inverse=True, return_counts=True)
        word, pair = np.split(at, 2)
        before = np.concatenate([np.roll(w, 1) for w in np.split(word, np.cumsum([len(w) for w in words])[:-1])])
        found.append(_Document(doc_id, doc_id is not None and doc_id in target, kinds, own, (word, before, pair)))
    return found


def _to_bytes(values: np.ndarray) -> bytes:
    """Numbers as their lowest bytes, then their second ones and so on, as far as any is not 0: short once compressed."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_bytes(raw: bytes, count: int) -> np.ndarray:
    values = np.zeros((count, 8), np.uint8)
    values[:, : len(raw) // count] = np.frombuffer(raw, np.uint8).reshape(-1, count).T
    return values.view("<u8").ravel()


_COUNTED = "group int, share int, size int, keys binary, everywhere binary, good binary, docs binary"
_ANSWERED = "group int, share int, size int, everywhere binary, good binary, kinds bigint, n_all bigint, n_good bigint"


def _table(rows: list[tuple], fields: str) -> pa.Table:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(", "))])
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _answer(rows: pa.Table) -> pa.Table:
    """Counts over all groups for the keys of one share, for each group in the order of its keys."""
    sizes = rows["size"].to_pylist()
    keys, *counts = (
        np.concatenate([_from_bytes(raw, n) for raw, n in zip(rows[c].to_pylist(), sizes, strict=True)])
        for c in ("keys", "everywhere", "good", "docs")
    )
    kinds, at = np.unique(keys, return_inverse=True)
    everywhere, good, docs = (np.bincount(at, weights=c).astype(np.int64) for c in counts)
    single = (kinds & np.uint64(1)).astype(bool)
    totals = int(single.sum()), int(everywhere[single].sum()), int(good[single].sum())
    # what no other document has needs no count: it is the document's own
    everywhere, good = (np.where(docs > 1, c, 0)[at] for c in (everywhere, good))
    out, start = [], 0
    for group, share, size in zip(rows["group"].to_pylist(), rows["share"].to_pylist(), sizes, strict=True):
        part = slice(start, start + size)
        out.append((group, share, size, _to_bytes(everywhere[part]), _to_bytes(good[part]), *totals))
        start, totals = start + size, (0, 0, 0)
    return _table(out, _ANSWERED)


def _loss(at: tuple, others: np.ndarray, n_words: float, n_kinds: int, share: float) -> float:
    """Mean loss of the words whose keys are `at` under a model that counted the keys `others` times."""
    word, before, pair = (others[a] for a in at)
    added, weight = SMOOTHING * share, SINGLE_WORDS * share
    alone = (word + added) / (n_words + added * n_kinds)
    return float(-np.log((pair + weight * alone) / (before + weight)).mean())


def score(docs: DataFrame, target: DataFrame) -> DataFrame:
    """`doc_id`, `n_ngrams`, `target_loss`, `background_loss` and `score` of every document.

    docs: doc_id, text; target: the doc_id of good documents, repeats allowed.
    n_ngrams counts the words and the end of the text, each scored after the word
    before; losses are in nats for each of them. Texts without words have none, and
    null losses and score. Rows that share a doc_id count as one document.
    """
    spark, path = docs.sparkSession, new_location(docs.sparkSession, "word-counts")
    chosen = target.select(F.col("doc_id").cast("bigint")).distinct()
    n_docs, n_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    share = max(1, chosen.count()) / max(1, n_docs)
    groups = n_bytes // GROUP_BYTES + 1
    # shares of the keys are about as large as two groups
    shares = groups // 2 + 1
    rows = docs.select(F.col("doc_id").cast("bigint"), F.lit(False).alias("marks"), packed(F.col("text")).alias("text"))
    rows = rows.union(chosen.select("doc_id", F.lit(True), F.lit(None).cast("binary")))
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int")).groupBy("group")

    def count(rows: pa.Table) -> pa.Table:
        found = _documents(rows)
        keys = np.concatenate([d.kinds for d in found] or [np.zeros(0, np.uint64)])
        if not len(keys):
            return _table([], _COUNTED)
        sizes, own = [len(d.kinds) for d in found], np.concatenate([d.own for d in found])
        good = own * np.repeat([d.in_target for d in found], sizes)
        named = np.repeat([d.doc_id is not None for d in found], sizes)
        kinds, at = np.unique(keys, return_inverse=True)
        columns = [kinds, *(np.bincount(at, weights=c).astype(np.int64) for c in (own, good, named))]
        of = kinds * np.uint64(shares) >> np.uint64(_KEY_BITS)
        cuts = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(kinds)]
        group = rows["group"][0].as_py()
        return _table(
            [(group, int(of[a]), b - a, *(_to_bytes(c[a:b]) for c in columns)) for a, b in zip(cuts, cuts[1:], strict=False)],
            _COUNTED,
        )

    grouped.applyInArrow(count, _COUNTED).groupBy("share").applyInArrow(_answer, _ANSWERED).write.parquet(path)
    answers = spark.read.parquet(path)
    n_kinds, n_all, n_good = (n or 0 for n in answers.agg(F.sum("kinds"), F.sum("n_all"), F.sum("n_good")).first())

    def judge(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found, answers = _documents(rows), answers.sort_by("share")
        keys = np.concatenate([d.kinds for d in found] or [np.zeros(0, np.uint64)])
        at, counts = np.unique(keys, return_inverse=True)[1], []
        for name in ("everywhere", "good"):
            parts = zip(answers[name].to_pylist(), answers["size"].to_pylist(), strict=True)
            counts.append(np.concatenate([np.zeros(0, np.uint64), *(_from_bytes(raw, n) for raw, n in parts)])[at])
        out, end = [], 0
        for d in found:
            size, start, end = len(d.at[0]), end, end + len(d.kinds)
            if not size:
                out.append((d.doc_id, 0, None, None))
                continue
            everywhere, good = (c[start:end].astype(float) for c in counts)
            # rows without a doc_id are not told apart, and are scored without counts
            known = (everywhere > 0) & (d.doc_id is not None)
            good = np.where(known, good - d.own * d.in_target, 0)
            everywhere = np.where(known, everywhere - d.own, 0)
            target_loss = _loss(d.at, good, n_good - size * d.in_target, n_kinds, share)
            out.append((d.doc_id, size, target_loss, _loss(d.at, everywhere, n_all - size, n_kinds, 1.0)))
        return _table(out, _LOSSES)

    losses = grouped.cogroup(answers.groupBy("group")).applyInArrow(judge, _LOSSES)
    return losses.withColumn("score", F.col("background_loss") - F.col("target_loss"))


_LOSSES = "doc_id bigint, n_ngrams bigint, target_loss double, background_loss double"


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each document resembles those that are labelled as good."""
    good = table(spark, sf_dir, "labels").filter("quality = 1").select("doc_id")
    return score(table(spark, sf_dir, "documents"), good)
