"""Benchmark decontamination of training documents.

The words of all test items go into one generalised suffix automaton. Each
document is streamed through it once; at every word the automaton knows the
longest run of words ending there that some item also has. A *window* is
`window` consecutive words of one item, or the whole item where it is
shorter. Document words inside any occurrence of a window are hit.

Words are runs of ASCII letters and digits and of all characters beyond
ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import append_columns, in_slices, table

WINDOW = 13
#: A document is contaminated when at least one word in so many is hit.
ONE_IN = 20
#: Item words held by one automaton; more items take further passes.
BLOCK_WORDS = 2_000_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256)
)

_RESULT = (
    "struct<n_words:bigint,n_hit:bigint,longest_match:int,"
    "spans:array<struct<start:int,end:int>>,items:array<string>>"
)


def words(text: bytes | None) -> list[bytes]:
    """The normalised words of a text; none for null."""
    return text.translate(_FOLD).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items.

    `marks[state]` lists the windows that belong to a state as (length, item
    ids); `up[state]` is the nearest state on its suffix links with marks.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for item_id, text in items:
            tokens = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)]
            if tokens:
                coded.append((item_id, tokens))
        for _, tokens in coded:
            last = 0
            for token in tokens:
                last = self._extend(last, token)
        marks: dict[int, dict[int, set]] = {}
        for item_id, tokens in coded:
            size, state = min(window, len(tokens)), 0
            for i, token in enumerate(tokens):
                state = self.next[state][token]
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    marks.setdefault(at, {}).setdefault(size, set()).add(item_id)
        self.marks = {s: [(n, frozenset(ids)) for n, ids in m.items()] for s, m in marks.items()}
        self.shortest = min((min(window, len(t)) for _, t in coded), default=0)
        self.up = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            parent = self.link[state]
            self.up[state] = parent if parent in self.marks else self.up[parent]

    def _new(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, token: int, target: int) -> int:
        """A copy of `target` that holds only what `state` can reach by `token`."""
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state != -1 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: int) -> int:
        target = self.next[last].get(token)
        if target is not None:
            fits = self.length[target] == self.length[last] + 1
            return target if fits else self._split(last, token, target)
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state != -1 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state != -1:
            target = self.next[state][token]
            fits = self.length[target] == self.length[state] + 1
            self.link[new] = target if fits else self._split(state, token, target)
        return new

    def stream(self, tokens: list[int]) -> Iterator[tuple[int, int, int, list]]:
        """(end, longest match, longest window, item ids) at each word that ends a window."""
        state = length = 0
        for i, token in enumerate(tokens, 1):
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
            at, within, found = state, length, []
            while at:
                found += [m for m in self.marks.get(at, ()) if m[0] <= within]
                at = self.up[at]
                within = self.length[at]
            if found:
                yield i, length, max(n for n, _ in found), [ids for _, ids in found]

    def judge(self, text: bytes | None) -> dict:
        """Word count, hit spans of words, longest match and item ids of one text."""
        tokens = list(map(self.vocabulary.get, words(text)))
        n = len(tokens)
        spans: list[list[int]] = []
        items: set = set()
        longest = 0
        if self.shortest and n >= self.shortest:
            # only runs of known words as long as the shortest window can hold one
            known = np.array([t is not None for t in tokens] + [False])
            edges = np.flatnonzero(np.diff(known, prepend=False))
            for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                if end - start < self.shortest:
                    continue
                for stop, match, size, ids in self.stream(tokens[start:end]):
                    longest = max(longest, match)
                    items.update(*ids)
                    first, stop = start + stop - size, start + stop
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append([first, stop])
        return {
            "n_words": n,
            "n_hit": sum(b - a for a, b in spans),
            "longest_match": longest,
            "spans": [{"start": a, "end": b} for a, b in spans],
            "items": sorted(x for x in items if x is not None),
        }


def merge_judgements(a: dict, b: dict) -> dict:
    """One judgement from those of two blocks of items."""
    spans: list[dict] = []
    for s in sorted(a["spans"] + b["spans"], key=lambda s: s["start"]):
        if spans and spans[-1]["end"] >= s["start"]:
            spans[-1]["end"] = max(spans[-1]["end"], s["end"])
        else:
            spans.append(dict(s))
    return {
        "n_words": a["n_words"],
        "n_hit": sum(s["end"] - s["start"] for s in spans),
        "longest_match": max(a["longest_match"], b["longest_match"]),
        "spans": spans,
        "items": sorted({*a["items"], *b["items"]}),
    }


def _item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item_id, text in rows.toLocalIterator():
        text = bytes(text or b"")
        block.append((item_id, text))
        size += len(text) // 4
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def judge_documents(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """`docs` with a column `contamination`: what each text shares with `items`.

    docs: any columns with `text`; items: `item_id`, `text`. The struct has
    n_words, n_hit, longest_match, spans (half-open, in words) and items (ids
    as strings, sorted, null ids left out). A null or empty text has no words
    and no hits; an empty item table hits nothing. An existing column
    `contamination` is replaced.
    """
    out = docs.drop("contamination")
    for k, block in enumerate(_item_blocks(items, block_words)):
        columns = [F.col("text").cast("binary")] + [F.col("contamination")] * (k > 0)
        out = out.withColumn("contamination", _judge(ItemAutomaton(block, window))(*columns))
    return out


def _judge(automaton: ItemAutomaton):
    """A function of texts and, from the second block of items on, what the earlier ones gave."""

    def judge(*columns: pa.Array) -> pa.Array:
        found = list(map(automaton.judge, columns[0].to_pylist()))
        if len(columns) > 1:
            found = list(map(merge_judgements, columns[1].to_pylist(), found))
        return pa.array(found, _arrow_result())

    return F.arrow_udf(in_slices(judge), _RESULT)


def _arrow_result() -> pa.DataType:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.struct(
        [
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("longest_match", pa.int32()),
            ("spans", pa.list_(span)),
            ("items", pa.list_(pa.string())),
        ]
    )


def cut_words(text: bytes, spans: list[dict]) -> bytes:
    """`text` without the given spans of words and what stands between their words."""
    at = [m.span() for m in _WORD.finditer(text.translate(_FOLD))]
    kept, end = [], 0
    for span in spans:
        kept.append(text[end : at[span["start"]][0]])
        end = at[span["end"] - 1][1]
    return b"".join([*kept, text[end:]])


def remove_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, one_in: int = ONE_IN
) -> DataFrame:
    """`docs` without what they share with `items`, in the same columns.

    Documents of which at least one word in `one_in` is hit go; of the others
    the hit spans are cut out of the text. Texts without a hit stay as they are.
    A text is judged and cut in one go, so that a task needs a single Python worker.
    """
    automata = [ItemAutomaton(block, window) for block in _item_blocks(items, BLOCK_WORDS)]

    def clean(texts: pa.Array) -> list[pa.Array]:
        found = []
        for text in texts.cast(pa.binary()).to_pylist():
            judged = functools.reduce(merge_judgements, (a.judge(text) for a in automata))
            stays = judged["n_hit"] == 0 or judged["n_hit"] * one_in < judged["n_words"]
            cut = stays and judged["n_hit"] > 0
            found.append({"stays": stays, "rest": cut_words(text, judged["spans"]).decode() if cut else None})
        return [pa.array(found, pa.struct([("stays", pa.bool_()), ("rest", pa.string())]))]

    judged = append_columns(docs, "contamination struct<stays:boolean,rest:string>", lambda: clean)
    left = judged.filter("contamination.stays").withColumn("text", F.coalesce("contamination.rest", "text"))
    return left.drop("contamination")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how much of it benchmark items contain, and which items."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = judge_documents(docs, table(spark, sf_dir, "benchmark"))
    c = F.col("contamination")
    return judged.select(
        "doc_id",
        c.n_words.alias("n_words"),
        c.n_hit.alias("n_hit"),
        F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(c["items"], ",").cast("binary"), 256).alias("items_sha256"),
        ((c.n_hit > 0) & (c.n_hit * ONE_IN >= c.n_words)).alias("contaminated"),
        c.longest_match.alias("longest_match"),
    )
