"""Long passages that a document repeats from another one, found exactly.

A window is a run of `size` consecutive tokens of one document. An anchor has
a name that depends on nothing but the tokens from its start to its end. So
equal windows hold equal anchors, and they are placed so that every window
holds one. The context of an anchor is all windows that hold it.

1. Anchors meet by name. Most names belong to one document and go no further.
2. Those of several documents meet again with their contexts. A context that
   an earlier document has too is repeated as a whole. An anchor is contested
   before or after its place if another document has half a window on that side
   of it, but not all of its context. Of any window at least half lies on one side.
3. Windows that lie on contested sides of all their anchors remain: those around
   the ends of repeated passages. They meet by the hash of their tokens.

So a passage costs one row for each of its anchors, not for each window, and
text that no other document has costs only the names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.rolling import Parts, mix
from tessera.llm.texts import packed, slices, unpacked
from tessera.operators.storage import new_location

#: Bytes of text that are searched at once: enough to share the fixed cost of a step among many short texts.
_TEXT_BYTES = 250_000
#: What only rules out documents, names and windows that repeat nothing is told by some bits of its hash, for shorter
#: rows: names meet by their upper _KEY_BITS, half windows by 32. A chance match costs a look at more windows and changes no result.
_KEY_BITS = 40
_LOW = np.uint64(0xFFFFFFFF)
#: What is told of an anchor's context, in the lowest bits of its hash: repeated, or contested before or after its place.
_REPEATED, _BEFORE, _AFTER, _FLAGS = 0, 1, 2, np.uint64(3)


class Tokens(NamedTuple):
    """The hashes of a text's tokens, and its anchors: start, end and name of each.

    An anchor that depends on an end of the text reaches beyond it, and so no
    window holds it. `at` is a place in each anchor that depends on the same tokens as its name.
    """

    values: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    name: np.ndarray
    at: np.ndarray


class Reader(NamedTuple):
    """How to find the tokens of a text, how to count them, and what may stand between two texts without being one."""

    tokenize: Callable[[bytes], Tokens]
    count: Callable[[bytes], int]
    separator: bytes


def _within(values: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Values that are equal only if both the given ones and their documents are."""
    return values ^ mix(doc.astype(np.uint64) + np.uint64(1))


def _listed(lists: pa.Array, *flags: int) -> np.ndarray:
    """The values of one list for each document, told apart by document; of contexts those with one of the flags."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    doc, values = np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False)
    if pa.types.is_int32(lists.type.value_type):
        return _within(values.view(np.uint32).astype(np.uint64), doc)
    values = values.view(np.uint64)
    if flags:
        chosen = np.isin(values & _FLAGS, flags)
        doc, values = doc[chosen], values[chosen] & ~_FLAGS
    return _within(values, doc)


class _Windows:
    """The windows and anchor contexts of some documents, read as one sequence of tokens."""

    def __init__(self, texts: list[bytes], read: Reader, size: int):
        length = np.array([read.count(t) for t in texts], np.int64)
        self.size, self.end = size, np.cumsum(length)
        self.begin = self.end - length
        tokens = read.tokenize(read.separator.join(texts))
        self.count = max(0, len(tokens.values) - size + 1)
        self.parts = Parts(tokens.values)
        doc = self.document(tokens.at)
        first = np.maximum(tokens.stop - size, self.begin[doc])
        last = np.minimum(tokens.start, self.end[doc] - size)
        held = first <= last
        self.first, self.last, self.doc, self.at = first[held], last[held], doc[held], tokens.at[held]
        self.name = tokens.name[held]
        self.key = self.name >> np.uint64(64 - _KEY_BITS) << np.uint64(64 - _KEY_BITS)
        place = mix((self.at - self.first).astype(np.uint64) + self.name)
        self.context = (self.parts.hash(self.first, self.last + size) ^ place) & ~_FLAGS

    def document(self, at: np.ndarray) -> np.ndarray:
        """The document that holds each of some tokens."""
        return np.maximum(np.searchsorted(self.begin, at, "right") - 1, 0)

    def sides(self) -> np.ndarray:
        """For each anchor, half a hash of the half window before its place and one of that after it.

        Half windows end where the context does."""
        half = (self.size + 1) // 2
        before = self.parts.hash(np.maximum(self.at - half, self.first), self.at)
        after = self.parts.hash(self.at, np.minimum(self.at + half, self.last + self.size))
        return before & ~_LOW | after & _LOW

    def flagged(self, contexts: pa.Array, *flags: int) -> np.ndarray:
        """Which anchors have a context that is listed for their document with one of the flags."""
        return np.isin(_within(self.context, self.doc), _listed(contexts, *flags))

    def _between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which windows lie in one of the given ranges."""
        edges = np.bincount(first, minlength=self.count + 1)
        return np.cumsum(edges - np.bincount(last + 1, minlength=self.count + 1))[:-1] > 0

    def holding(self, anchors: np.ndarray) -> np.ndarray:
        """Which windows hold one of the given anchors."""
        return self._between(self.first[anchors], self.last[anchors])

    def undecided(self, contexts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows with at least half on a contested side of each anchor: start, document and hash."""
        long = self.end - self.begin >= self.size
        open_ = self._between(self.begin[long], self.end[long] - self.size)
        middle = np.clip(self.at - (self.size + 1) // 2, self.first - 1, self.last)
        for first, last, side in ((self.first, middle, _BEFORE), (middle + 1, self.last, _AFTER)):
            settled = ~self.flagged(contexts, side, _BEFORE | _AFTER)
            open_ &= ~self._between(first[settled], last[settled])
        at = np.flatnonzero(open_)
        return at, self.document(at), self.parts.hash(at, at + self.size)

    def covered(self, windows: np.ndarray) -> pa.Array:
        """For each document, the spans of tokens inside the given windows."""
        at = np.flatnonzero(windows)
        doc = self.document(at)
        new = np.flatnonzero((np.diff(at, prepend=-self.size - 1) > self.size) | (np.diff(doc, prepend=-1) > 0))
        doc, starts = doc[new], at[new]
        ends = at[np.r_[new[1:], len(at)] - 1] + self.size if len(at) else at
        spans = [pa.array(x - self.begin[doc], pa.int32()) for x in (starts, ends)]
        offsets = np.searchsorted(doc, np.arange(len(self.begin) + 1))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(spans, ["start", "end"])
        )


def repeated_spans(
    docs: DataFrame, read: Reader, size: int, rest_of: Callable[[bytes, list[dict]], bytes | str], kind: str
) -> DataFrame:
    """`docs` with binary `text`, `n_tokens`, `spans`: the tokens inside repeated windows, and `kept`.

    `kept`, of type `kind` (binary or string), is what `rest_of` makes of a text and its spans.
    It is made where the text is read, so that a task needs a single Python worker.

    A window is repeated if it also starts in a document with a smaller
    doc_id. Spans are half-open and in order. Null texts have no tokens; rows
    that share a doc_id are parts of one document. Rows without a doc_id are documents
    of their own, after all others. Existing columns n_tokens, spans and kept are replaced.
    """
    if not docs.filter(F.col("doc_id").isNull()).isEmpty():
        path = new_location(docs.sparkSession, "numbered")
        number = F.coalesce("doc_id", F.monotonically_increasing_id())
        place = F.struct(F.col("doc_id").isNull().alias("unnamed"), number.alias("number"))
        docs.withColumn("doc_id", place).write.parquet(path)
        found = repeated_spans(docs.sparkSession.read.parquet(path), read, size, rest_of, kind)
        return found.withColumn("doc_id", F.when(~F.col("doc_id.unnamed"), F.col("doc_id.number")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rest = docs.drop("doc_id", "text", "n_tokens", "spans", "kept")
    others = F.struct(*[F.col(f"`{c}`") for c in rest.columns]) if rest.columns else F.lit(None).cast("int")
    plain = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    # every step reads all columns, so that the documents are shuffled once for all of them
    whole = docs.select("doc_id", packed(F.col("text")).alias("text"), others.alias("others"))

    def rows(of: Callable, *names: str) -> Callable:
        """One output row for each value that `of` gives for a document."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # texts come packed from a shuffle, which also brings the lists
                for part in _unpacked(batch) if batch.num_columns > 2 else slices(batch, 1, _TEXT_BYTES):
                    lists = part.columns[3:]
                    wanted = _any(lists) if lists else np.ones(len(part), bool)
                    windows = _Windows(_texts(part.column(1), wanted), read, size)
                    doc, *values = of(windows, *lists)
                    # in document order, since neighbours with the same doc_id take less room in a shuffle
                    at = np.sort(np.unique(_within(values[-1], doc), return_index=True)[1])
                    columns = [pa.array(v[at].view(np.int64)) for v in values[: len(names)]]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(doc[at])), *columns], ["doc_id", *names]
                    )

        return run

    def anchors(w: _Windows) -> tuple[np.ndarray, ...]:
        return w.doc, w.key

    def contexts(w: _Windows, names: pa.Array) -> tuple[np.ndarray, ...]:
        shared = np.isin(_within(w.key >> np.uint64(32), w.doc), _listed(names))
        return tuple(x[shared] for x in (w.doc, w.key, w.sides(), w.context))

    def open_windows(w: _Windows, flags: pa.Array) -> tuple[np.ndarray, ...]:
        return w.undecided(flags)[1:]

    kept_type = {"binary": pa.binary(), "string": pa.string()}[kind]

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _unpacked(batch):
                flags, later = part.columns[3:]
                w = _Windows(_texts(part.column(1), _any([flags, later])), read, size)
                gone = w.holding(w.flagged(flags, _REPEATED))
                at, doc, found = w.undecided(flags)
                gone[at[np.isin(_within(found, doc), _listed(later))]] = True
                texts, covered = [text or b"" for text in part.column(1).to_pylist()], w.covered(gone)
                kept = [rest_of(text, s) for text, s in zip(texts, covered.to_pylist(), strict=True)]
                made = pa.array(map(read.count, texts), pa.int64()), covered, pa.array(kept, kept_type)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], *made], ["doc_id", "text", "others", "n_tokens", "spans", "kept"]
                )

    def per_document(df: DataFrame, values: Column, name: str) -> DataFrame:
        return df.groupBy("doc_id").agg(F.collect_list(values).alias(name))

    def several(column: str, *group: str) -> Column:
        same = Window.partitionBy(*group)
        return F.min(column).over(same) != F.max(column).over(same)

    named = plain.mapInArrow(rows(anchors, "key"), f"doc_id {id_type}, key bigint")
    named = named.withColumn("shared", several("doc_id", "key"))
    shared = per_document(named.filter("shared"), F.shiftright("key", 32).cast("int"), "names")
    columns = ["key", "sides", "context"]
    met = whole.join(shared, "doc_id", "left").mapInArrow(
        rows(contexts, *columns), ", ".join([f"doc_id {id_type}", *(f"{c} bigint" for c in columns)])
    )
    first = F.min("doc_id").over(Window.partitionBy("key", "context"))
    near = [several("doc_id", "key", side) & several("context", "key", side) for side in ("before", "after")]
    contested = [F.when(c, flag).otherwise(0) for c, flag in zip(near, (_BEFORE, _AFTER), strict=True)]
    # the two halves of `sides` as columns
    halves = {"before": F.shiftright("sides", 32), "after": F.col("sides").bitwiseAND(int(_LOW))}
    judged = met.repartition("key").withColumns(halves).select(
        "doc_id", "context", (first < F.col("doc_id")).alias("repeated"), (contested[0] + contested[1]).alias("sides")
    )
    flag = F.when(F.col("repeated"), _REPEATED).otherwise(F.col("sides")).cast("bigint")
    flags = per_document(judged.filter("repeated or sides > 0"), F.col("context").bitwiseOR(flag), "flags")
    undecided = whole.join(flags, "doc_id", "left")
    undecided = undecided.mapInArrow(rows(open_windows, "key"), f"doc_id {id_type}, key bigint")
    first = F.min("doc_id").over(Window.partitionBy("key"))
    later = per_document(undecided.withColumn("first", first).filter("first < doc_id"), F.col("key"), "later")
    last = whole.join(flags, "doc_id", "left").join(later, "doc_id", "left")
    added = T.StructType.fromDDL(f"n_tokens bigint, spans array<struct<start:int,end:int>>, kept {kind}")
    found = last.mapInArrow(spans, T.StructType([*whole.schema.fields, *added.fields]))
    return found.select("doc_id", "text", *(["others.*"] if rest.columns else []), *added.names)


def _any(lists: list[pa.Array]) -> np.ndarray:
    """For which documents one of the lists holds a value."""
    sizes = [pc.fill_null(pc.list_value_length(x), 0).to_numpy(zero_copy_only=False) for x in lists]
    return np.sum(sizes, axis=0) > 0


def _unpacked(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of `batch` with the packed texts in column 1 as they were."""
    for part in slices(batch, 1, _TEXT_BYTES):
        texts = pa.array(unpacked(part.column(1)), pa.binary())
        yield from slices(part.set_column(1, "text", texts), 1, _TEXT_BYTES)


def _texts(texts: pa.Array, wanted: np.ndarray) -> list[bytes]:
    """The wanted texts, and empty ones in place of the others."""
    return [text if text and w else b"" for text, w in zip(texts.to_pylist(), wanted.tolist(), strict=True)]
