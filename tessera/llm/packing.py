"""Packing of tokenised documents into as few sequences of a fixed room as possible.

A document longer than a sequence is cut into full pieces and a rest. Which
pieces share a sequence is decided on the histogram of piece lengths alone,
whose size does not grow with the data:

1. Patterns of up to three lengths that occur and exactly fill a sequence are listed.
2. Non-negative least squares fits how often each pattern repeats, so that
   together they use up the histogram. The numbers are rounded.
3. Pieces left over go, longest first, where they leave the least room.

The result is a list of runs: so many pieces of one length, counted from a
rank, lie at one offset of consecutive sequences. A piece finds its place by
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bpe import PairMerger, WordSplitter
from tessera.llm.texts import WordIds, slices, table, tokenizer_file
from tessera.operators.storage import new_location

ROOM, END_ID = 4096, 1
#: Patterns listed for each longest length, at most; tried in turn until no packing can be better.
CHOICES = (8, 4, 16, 2, 32)
#: Steps of the least squares.
STEPS = 200


def find_patterns(counts: np.ndarray, choices: int) -> np.ndarray:
    """Rows of three lengths that occur in `counts` and together fill a sequence; the last may be 0.

    For every longest length there are at most `choices` ways, spread evenly.
    """
    room, found = len(counts) - 1, []
    there = counts > 0
    there[0] = True
    for first in np.flatnonzero(there[:room]).tolist():
        rest = room - first
        second = np.arange(-(-rest // 2), min(first, rest) + 1)
        second = second[there[second] & there[rest - second]]
        if second.size:
            second = second[np.unique(np.linspace(0, len(second) - 1, choices).astype(int))]
            found.append(np.stack([np.full_like(second, first), second, rest - second], 1))
    return np.concatenate(found or [np.empty((0, 3), np.int64)])


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative least squares: how often each pattern repeats to use up `counts` best.

    Each step spreads what the patterns leave of every length, or use too much
    of it, evenly over the patterns that hold it.
    """
    holds = np.maximum(np.bincount(patterns.ravel(), minlength=len(counts)), 1)
    repeats = np.zeros(len(patterns))
    real = (patterns > 0).astype(float)
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), (real * repeats[:, None]).ravel(), len(counts))
        missing = (counts - used) / holds
        repeats = np.maximum(repeats + (missing[patterns] * real).sum(1) / real.sum(1), 0)
    return repeats


class Packer:
    """Places pieces, given as counts by length, into sequences of `room` tokens."""

    def __init__(self, counts: np.ndarray, room: int):
        self.left, self.room = counts.copy(), room
        self.rank = np.zeros_like(counts)
        self.sequences = 0
        #: Open sequences by free room, as lists of [first, how many].
        self.open: list[list[list[int]]] = [[] for _ in range(room + 1)]
        self.free = np.zeros(room + 1, np.int64)
        #: length, first rank, how many, first sequence, offset
        self.runs: list[tuple[int, int, int, int, int]] = []

    def start(self, n: int) -> None:
        """Open `n` empty sequences."""
        self._put(self.room, self.sequences, n)
        self.sequences += n

    def _put(self, room: int, first: int, n: int) -> None:
        self.open[room].append([first, n])
        self.free[room] += n

    def place(self, length: int, room: int, n: int) -> None:
        """Put one piece of `length` into each of `n` sequences with that free room."""
        self.left[length] -= n
        self.free[room] -= n
        while n:
            group = self.open[room][-1]
            some = min(n, group[1])
            group[1] -= some
            first = group[0] + group[1]
            if not group[1]:
                self.open[room].pop()
            self.runs.append((length, int(self.rank[length]), some, first, self.room - room))
            self.rank[length] += some
            self._put(room - length, first, some)
            n -= some

    def repeat(self, pattern: list[int], n: int) -> None:
        """Fill `n` new sequences with one piece of each length in `pattern`."""
        self.start(n)
        room = self.room
        for length in pattern:
            self.place(length, room, n)
            room -= length

    def fill(self) -> None:
        """Place all pieces left, longest first, each where it leaves the least room."""
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while n := int(self.left[length]):
                fitting = np.flatnonzero(self.free[length:])
                if fitting.size:
                    room = length + int(fitting[0])
                    self.place(length, room, min(n, int(self.free[room])))
                else:
                    self.start(-(-n // (self.room // length)))


def pack_lengths(counts: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of sequences, and runs (length, first rank, how many, first sequence, offset).

    counts: how many pieces have each length, from 0 to the room of a sequence.
    """
    room, best = len(counts) - 1, None
    for choices in CHOICES:
        packer = _packed(counts, room, choices)
        if best is None or packer.sequences < best.sequences:
            best = packer
        if best.sequences == -(-int(counts @ np.arange(room + 1)) // room):
            break
    return best.sequences, np.array(best.runs, np.int64).reshape(-1, 5)


def _packed(counts: np.ndarray, room: int, choices: int) -> Packer:
    packer = Packer(counts, room)
    patterns = find_patterns(counts, choices)
    repeats = fit_repeats(patterns, counts)
    for i in np.argsort(-repeats, kind="stable").tolist():
        members = patterns[i][patterns[i] > 0].tolist()
        n = min(round(repeats[i]), *(int(packer.left[m]) // members.count(m) for m in members))
        if n > 0:
            packer.repeat(members, n)
    packer.fill()
    return packer


class _Words(WordIds):
    MOST_WORDS = 600_000


class _Encoder:
    """Token ids of texts, with a large store of words."""

    def __init__(self, content: str):
        self.split, self.ids = WordSplitter(content), _Words(PairMerger(json.loads(content)["model"]))
        self.special = {word: np.int32(i).tobytes() for word, i in self.split.special.items()}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        self.ids.known.update(self.special)
        return self.ids([self.split(text) for text in texts.to_pylist()])


@functools.cache
def _kept_encoder(content: str) -> _Encoder:
    """One encoder for all tasks of a Python worker, since they meet the same words."""
    return _Encoder(content)


PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def cut(docs: DataFrame, tokenizer: str, room: int = ROOM, end_id: int = END_ID) -> DataFrame:
    """The pieces of tokenised `docs` (doc_id, text): doc_id, piece (from 0), start, length, ids.

    tokenizer: content of a tokenizers JSON file, as for byte-pair encoding.
    `end_id` follows each document, so null and empty texts make one piece of
    length 1. Documents of more than `room` ids are cut into pieces of `room`
    and a rest; start counts the ids before a piece. ids are little-endian
    unsigned 32-bit integers. Rows that share a doc_id, or lack one, are cut each on their own.
    """

    names = T.StructType.fromDDL(PIECE).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _kept_encoder(tokenizer)
        for batch in batches:
            for rows in slices(batch, 1):
                ids = encode(rows.column(1))
                flat = np.insert(ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id)
                sizes = np.diff(ids.offsets.to_numpy()) + 1
                times = -(-sizes // room)
                of = np.repeat(np.arange(len(sizes)), times)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
                start = piece.astype(np.int64) * room
                length = np.minimum(sizes[of] - start, room)
                ends = np.cumsum([0, *length], dtype=np.int32) * 4
                data = [None, pa.py_buffer(ends), pa.py_buffer(flat.astype("<u4"))]
                arrays = [
                    rows.column(0).take(pa.array(of)),
                    pa.array(piece, pa.int32()),
                    pa.array(start),
                    pa.array(length, pa.int64()),
                    pa.BinaryArray.from_buffers(pa.binary(), len(of), data),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECE)


def _ranked(pieces: DataFrame, room: int) -> DataFrame:
    """`pieces` with `part`, the task that handles a row, and `rank`, its number there among equal lengths."""
    at, names = pieces.columns.index("length"), [*pieces.columns, "part", "rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(room + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(at).to_numpy()
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=room + 1)
            first = (np.cumsum(counts) - counts)[length[order]]
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - first + seen[length[order]]
            seen += counts
            columns = [*batch.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(rank)]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([*pieces.schema, *T.StructType.fromDDL("part int, rank bigint")])
    return pieces.mapInArrow(run, schema)


def pack(pieces: DataFrame, room: int = ROOM) -> DataFrame:
    """`pieces` with sequence_id and offset, the place of each piece in a sequence.

    pieces: any columns but part, rank and the new ones, with `length` as bigint from
    1 to `room`. The pieces of a sequence lie side by side from offset 0. The
    pieces are stored once, since their ranks must not change between the histogram and the places.
    """
    spark, path = pieces.sparkSession, f"{new_location(pieces.sparkSession, 'pieces')}/pieces"
    _ranked(pieces, room).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(room + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most `room` rows
        histogram[length] = n
    _, runs = pack_lengths(histogram)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    stride = int(histogram.max()) + 1
    keys = runs[:, 0] * stride + runs[:, 1]

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        _, first, _, sequence, offset = runs[np.searchsorted(keys, lengths * stride + ranks, "right") - 1].T
        return pa.StructArray.from_arrays([pa.array(sequence + ranks - first), pa.array(offset)], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = F.arrow_udf(place, "sequence_id bigint, offset bigint")("length", F.col("rank") + F.col("before"))
    joined = stored.join(before, ["part", "length"]).withColumn("place", placed)
    return joined.select(*[F.col(f"`{c}`") for c in pieces.columns], "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of ROOM tokens, with a checksum of their ids."""
    pieces = cut(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
