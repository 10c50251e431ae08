"""Removal of long word passages that an earlier document has, by recompression.

Rounds replace short runs of one word, and then pairs of neighbouring
symbols, by new symbols. Whether a pair merges depends on its two symbols
alone: one half of all symbols may only begin a pair, the other half only end
one. A new name is a hash of what it stands for, so it is the same in every
task without a table of names. Equal passages thus end up with equal symbols
but for a few words at their ends, and every window of 50 words holds a whole
symbol. Each window is anchored at the one of its symbols with the least hash, so
that few symbols stand for all windows. Shared anchors reveal the repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.repeats import Reader, Tokens, repeated_spans
from tessera.llm.rolling import mix, word_bounds, word_hashes
from tessera.llm.texts import table

WINDOW = 50
#: Runs of up to RUN equal words become one symbol, then PAIRINGS rounds merge pairs. What a
#: round can change at an end of a window is the longest symbol before it: 3 + 3 + 6 + 12 words.
RUN, PAIRINGS = 3, 3
#: Symbols are ordered by the upper bits of their hashes and then by place.
_PLACE = np.uint64((1 << 30) - 1)


def _name_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols for short runs and single words, and the words that each depends on."""
    first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    length = np.diff(np.r_[first, len(words)])
    at, run = np.arange(len(words)), np.repeat(np.arange(len(first)), length)
    short = length[run] <= RUN
    start = np.where(short, first[run] - 1, np.maximum(first[run], at - RUN))
    stop = np.where(short, first[run] + length[run] + 1, start + RUN + 1)
    names = np.where(short, mix(words + length[run].astype(np.uint64)), words)
    keep = ~short | (at == first[run])
    return names[keep], start[keep], stop[keep]


def _name_pairs(
    names: np.ndarray, start: np.ndarray, stop: np.ndarray, turn: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each symbol that may begin a pair with a next one that may end it."""
    begins = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
    # a symbol's fate depends on the next one if it may begin a pair, else on the one before
    before, after = np.r_[-1, start[:-1]], np.r_[stop[1:], stop[-1] + 1]
    other_stop, other_start = np.r_[0, stop[:-1]], np.r_[start[1:], start[-1]]
    low = np.minimum(start, np.where(begins, other_start, before))
    high = np.maximum(stop, np.where(begins, after, other_stop))
    pair = np.flatnonzero(begins[:-1] & ~begins[1:])
    names, keep = names.copy(), np.ones(len(names), bool)
    names[pair] = mix(names[pair] * np.uint64(3) + mix(names[pair + 1]))
    keep[pair + 1] = False
    return names[keep], low[keep], high[keep]


def _least(ranks: np.ndarray, first: np.ndarray, last: np.ndarray, count: int) -> np.ndarray:
    """For each of `count` places, the least rank among the ranges (first to last) that hold it."""
    # two overlapping stretches of a power of two cover a range, and are then halved down to single places
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    found = np.full((int(level.max(initial=0)) + 1, count), np.iinfo(np.uint64).max, np.uint64)
    for start in (first, last + 1 - (1 << level)):
        np.minimum.at(found.reshape(-1), level * count + start, ranks)
    for k in range(len(found) - 1, 0, -1):
        half = 1 << (k - 1)
        np.minimum(found[k - 1], found[k], out=found[k - 1])
        np.minimum(found[k - 1, half:], found[k, :-half], out=found[k - 1, half:])
    return found[0]


def symbols(text: bytes, size: int = WINDOW) -> Tokens:
    """The words of a text, and for each symbol that anchors windows what these have in common."""
    words = word_hashes(np.frombuffer(text, np.uint8))
    none = np.zeros(0, np.int64)
    if len(words) < size:
        return Tokens(words, none, none, words[:0], none)
    names, start, stop = _name_runs(words)
    for turn in range(1, PAIRINGS + 1):
        names, start, stop = _name_pairs(names, start, stop, turn)
    first, last = np.maximum(stop - size, 0), np.minimum(start, len(words) - size)
    held = np.flatnonzero(first <= last)
    names, at, first, last = names[held], (start[held] + stop[held]) // 2, first[held], last[held]
    ranks = mix(names) & ~_PLACE | np.arange(len(names), dtype=np.uint64)
    of = (_least(ranks, first, last, len(words) - size + 1) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    last = np.r_[first[1:], len(of)] - 1
    return Tokens(words, last, first + size, names[of[first]], at[of[first]])


def remove_spans(text: bytes, spans: list[dict]) -> str:
    """The words outside the spans, joined by one space."""
    starts, ends = word_bounds(np.frombuffer(text, np.uint8))
    words = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    for span in reversed(spans):
        del words[span["start"] : span["end"]]
    return b" ".join(words).decode()


def remove_repeated_words(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed, spans and `kept`: the text without repeated passages.

    Every word goes that lies in `size` consecutive words which also start in a
    document with a smaller doc_id. `kept` joins the other words by one space.
    Null and empty texts have no words.
    """
    read = Reader(lambda text: symbols(text, size), lambda text: len(text.split()), b" ")
    found = repeated_spans(docs.select("doc_id", "text"), read, size, remove_spans, "string")
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id",
        F.col("n_tokens").alias("n_words"),
        removed.alias("n_removed"),
        "spans",
        "kept",
    )


def document_word_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document, and a digest of the others."""
    return remove_repeated_words(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
