"""Removal of long byte strings that an earlier document has."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.repeats import Reader, Tokens, repeated_spans
from tessera.llm.rolling import BYTE_VALUES, Parts
from tessera.llm.texts import table

WINDOW = 50
#: Each window is anchored at the first of its strings of ANCHOR bytes with the least hash.
ANCHOR = 16
#: Strings are ordered by the upper bits of their hashes and then by place, in stretches of this size.
_STRETCH = 1 << 22


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(text: bytes, size: int = WINDOW) -> Tokens:
    """The bytes of a text, and for each string that anchors windows what these have in common."""
    values = BYTE_VALUES[np.frombuffer(text, np.uint8)]
    names, width = Parts(values).windows(ANCHOR), size - ANCHOR + 1
    place, found = np.uint64(2 * _STRETCH - 1), []
    for at in range(0, len(names) - width + 1, _STRETCH):
        part = names[at : at + _STRETCH + width - 1]
        least = _least(part & ~place | np.arange(len(part), dtype=np.uint64), width)
        found.append((least & place).astype(np.int64) + at)
    if not found:
        none = np.zeros(0, np.int64)
        return Tokens(values, none, none, names[:0], none)
    of = np.concatenate(found)
    first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    last = np.r_[first[1:], len(of)] - 1
    return Tokens(values, last, first + size, names[of[first]], of[first] + ANCHOR // 2)


def remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """The bytes outside the spans."""
    ends = [0, *(s["end"] for s in spans)]
    starts = [*(s["start"] for s in spans), None]
    return b"".join([text[a:b] for a, b in zip(ends, starts, strict=True)])


def _readable(text: bytes, spans: list[dict]) -> str:
    return remove_spans(text, spans).decode(errors="ignore")


def _without(docs: DataFrame, size: int, rest_of: Callable[[bytes, list[dict]], bytes | str], kind: str) -> DataFrame:
    found = repeated_spans(docs, Reader(lambda text: anchors(text, size), len, b""), size, rest_of, kind)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    return found.withColumns({"n_bytes": F.col("n_tokens"), "n_removed": removed}).drop("n_tokens")


def remove_repeated_bytes(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """`docs` with n_bytes, n_removed, spans and `kept`: the bytes outside repeated strings.

    Every byte goes that lies in a string of `size` bytes which also starts in a
    document with a smaller doc_id. What is left may cut a character, so `kept` is
    binary, as is `text` here. Null and empty texts have no bytes. Existing
    columns of the new names are replaced.
    """
    return _without(docs, size, remove_spans, "binary")


def without_repeated_bytes(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """`docs` with repeated strings cut out of the texts, in the same columns.

    Parts of a character that a cut leaves go too, and so do documents of which
    nothing but white space is left.
    """
    found = _without(docs, size, _readable, "string")
    cut = F.col("n_removed") > 0
    text = F.when(cut, F.col("kept")).otherwise(F.col("text").cast("string"))
    left = found.withColumn("text", text).filter(~cut | F.col("text").rlike(r"\S"))
    return left.select([F.col(f"`{c}`") for c in docs.columns])


def document_byte_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many bytes repeat an earlier document, and a digest of the others."""
    return remove_repeated_bytes(table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
