"""Language identification by averaged subword embeddings.

The subwords of a text are the byte n-grams of its words, hashed to a fixed
number of buckets. The mean of their embeddings goes through a linear
softmax. Embeddings and weights are trained together by stochastic gradient
descent. A temperature fitted on examples kept aside calibrates the scores,
so that texts below a score can be rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import append_columns, table

UNKNOWN = "und"
#: Documents that a model learns from, at most, and the longest of them in characters.
TRAINING_DOCUMENTS, TRAINING_CHARACTERS = 5_000, 20_000
#: Calibrated score below which a language is not trusted.
LEAST_SCORE = 0.4

_BUCKETS, _SIZES, _DIMENSIONS = 1 << 13, (1, 2, 3, 4), 16
#: ASCII letters in lower case, bytes beyond ASCII as they are, all else a space.
_FOLD = np.array(
    [c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint32
)


class Model(NamedTuple):
    languages: list[str]
    #: Score of each language for each bucket: embeddings times weights.
    scores: np.ndarray
    bias: np.ndarray
    temperature: float


def subwords(raw: np.ndarray) -> list[np.ndarray]:
    """Bucket of the n-gram that starts at each byte, for each size."""
    letters = _FOLD[raw]
    code, out = np.zeros(len(raw), np.uint32), []
    for size in range(1, max(_SIZES) + 1):
        code = code[: len(raw) - size + 1] * np.uint32(256) + letters[size - 1 :]
        if size in _SIZES:
            out.append((code * np.uint32(2654435761) + np.uint32(size * 40503) * code) >> np.uint32(19))
    return out


def profile(grams: list[np.ndarray], start: int, stop: int) -> np.ndarray:
    """Share of each bucket among the n-grams of the bytes start to stop."""
    counts = np.zeros(_BUCKETS, np.float32)
    for size, codes in zip(_SIZES, grams, strict=True):
        counts += np.bincount(codes[start : max(start, stop - size + 1)], minlength=_BUCKETS)
    return counts / max(1.0, counts.sum())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(texts: list[str], labels: list[str], steps: int = 3_000, rate: float = 20.0) -> Model:
    """Fit a model by stochastic gradient descent; a fifth of the examples calibrates it."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    seen = np.empty((len(texts), _BUCKETS), np.float32)
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.encode(), np.uint8)
        seen[i] = profile(subwords(raw), 0, len(raw))
    rng = np.random.default_rng(7)
    order = rng.permutation(len(seen))
    aside, learn = order[: len(order) // 5], order[len(order) // 5 :]
    vectors = rng.normal(0, 0.1, (_BUCKETS, _DIMENSIONS)).astype(np.float32)
    weights = np.zeros((_DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    truth = np.eye(len(languages), dtype=np.float32)[target]
    batches = max(1, len(learn) // 32)
    epochs = -(-steps // batches)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(learn), batches):
            mean = seen[batch] @ vectors
            error = (_softmax(mean @ weights + bias) - truth[batch]) / max(1, len(batch))
            back = seen[batch].T @ (error @ weights.T)
            weights -= step * 0.05 * mean.T @ error
            bias -= step * 0.01 * error.sum(0)
            vectors -= step * 10 * back
    scores = vectors @ weights
    raw = seen[aside] @ scores + bias
    picked = np.arange(len(aside)), target[aside]
    heats = np.geomspace(0.1, 10, 41)
    losses = [-np.log(_softmax(raw / t)[picked] + 1e-9).sum() for t in heats]
    return Model(languages, scores, bias, float(heats[int(np.argmin(losses))]) if len(aside) else 1.0)


def train_on(docs: DataFrame, allowed: Column | None = None) -> Model | None:
    """A model of the languages in `lang`; None without any labelled text.

    At most TRAINING_DOCUMENTS whole texts of up to TRAINING_CHARACTERS are
    used, chosen by a hash of the text among those where `allowed` holds.
    """
    usable = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    usable &= F.length("text") <= TRAINING_CHARACTERS
    rows = docs.filter(usable & (F.lit(True) if allowed is None else allowed)).select("text", "lang")
    # the bound is found on hashes alone, so that only the sample's texts reach the driver
    chosen = F.xxhash64("text")
    least = rows.select(chosen.alias("h")).distinct().orderBy("h").limit(TRAINING_DOCUMENTS)
    bound = least.agg(F.max("h")).first()[0]
    sample = rows.filter(chosen <= bound).groupBy("text").agg(F.min("lang").alias("lang")).collect()
    sample.sort(key=lambda r: r.text)
    return train([r.text for r in sample], [r.lang for r in sample]) if sample else None


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """`docs` with lang_pred, a learned language, and its calibrated score.

    Texts that are null or have no letter, and all texts where there is no
    model, are `und` with score 0. Existing columns of these names are replaced.
    """

    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        def judge(texts: pa.Array) -> list[pa.Array]:
            raw = texts.cast(pa.large_binary())
            ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset :][: len(raw) + 1]
            data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
            grams, ends = subwords(data), ends - ends[0]
            rows = [profile(grams, a, b) @ model.scores for a, b in zip(ends, ends[1:], strict=False)]
            chance = _softmax((np.array(rows) + model.bias) / model.temperature)
            names = pa.array(model.languages).take(pa.array(chance.argmax(1)))
            return [names, pa.array(chance.max(1).astype(np.float64))]

        return judge

    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    judged = append_columns(docs, "lang_pred string, score double", prepare)
    return judged.withColumns(
        {
            "lang_pred": F.when(readable, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(readable, F.col("score")).otherwise(0.0),
        }
    )


def with_known_language(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents whose language the model recognises, in the same columns.

    Where no document is labelled there is nothing to learn from, and all documents stay.
    """
    model = train_on(docs)
    if model is None:
        return docs
    judged = identify(docs, model)
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)
    return judged.filter(known).select([F.col(f"`{c}`") for c in docs.columns])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is never learned from."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_on(docs, ~held_out)
    judged = identify(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
