"""What the text operators share."""

from __future__ import annotations

import functools
import itertools
import os
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text that a Python worker handles at once; a longer text stands alone.
SLICE_BYTES = 2_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the Parquet tables in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in `folder`, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def append_columns(
    docs: DataFrame, fields: str, prepare: Callable[[], Callable], column: str = "text"
) -> DataFrame:
    """`docs` with the columns `fields` (DDL), computed in Python from one column.

    `prepare` runs once per task and returns the function that maps an Arrow
    array of `column` to one Arrow array per field. Arrays hold about
    SLICE_BYTES, so memory stays bounded whatever the session's batch size.
    Columns that `docs` already has under the new names are replaced.
    """
    added = T.StructType.fromDDL(fields)
    docs = docs.drop(*added.names)
    at, names = docs.columns.index(column), [*docs.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, at):
                arrays = [*part.columns, *compute(part.column(at))]
                yield pa.RecordBatch.from_arrays(arrays, names)

    # the input goes by position, since names may hold dots
    return docs.toDF(*map(str, range(len(docs.columns)))).mapInArrow(run, T.StructType([*docs.schema.fields, *added.fields]))


def slices(batch: pa.RecordBatch, at: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """`batch` in parts of about `size` bytes of its column `at`.

    What Arrow no longer uses goes back to the system afterwards, since Python workers outlive their tasks.
    """
    ends = np.cumsum(_sizes(batch.column(at))) // size
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
    for a, b in itertools.pairwise(cuts):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def in_slices(compute: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """A function of Arrow columns, by texts in the first one, that works on about SLICE_BYTES of them at once."""

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays(list(columns), list(map(str, range(len(columns)))))
        found = [compute(*part.columns) for part in slices(batch, 0)]
        return pa.concat_arrays(found) if found else compute(*columns)

    return run


def packed(text: Column) -> Column:
    """A text column in a shorter form, for shuffles."""

    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else zlib.compress(t, 1) for t in texts.to_pylist()], pa.binary())

    return F.arrow_udf(in_slices(pack), "binary")(text.cast("binary"))


def unpacked(texts: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The texts that `packed` shortened."""
    return [None if t is None else zlib.decompress(t) for t in texts.to_pylist()]


def _sizes(array: pa.Array) -> np.ndarray:
    """Bytes of each value of a string, binary or int list column."""
    if pa.types.is_list(array.type):
        sizes = pc.multiply(pc.list_value_length(array), 4)
    else:
        sizes = pc.binary_length(array)
    return pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)


#: Texts of these characters need no Unicode tables to split: Latin letters and common marks.
PLAIN = re.compile(r"[\x00-\u024f\u2010-\u2027]*")


@functools.cache
def plain_pattern(pattern: str) -> re.Pattern:
    r"""`pattern` for texts that PLAIN matches, for the faster standard engine.

    \p{L}, \p{N} and \s may stand in square brackets only.
    """
    for name, holds in (
        (r"\p{L}", lambda c: unicodedata.category(c)[0] == "L"),
        (r"\p{N}", lambda c: unicodedata.category(c)[0] == "N"),
        (r"\s", lambda c: c in "\t\n\v\f\r \x85\xa0"),
    ):
        pattern = pattern.replace(name, "".join(f"\\u{c:04x}" for c in range(0x250) if holds(chr(c))))
    return re.compile(pattern)


class WordIds:
    """Token ids of texts that are given as lists of words.

    `encode` maps new words to little-endian 32-bit ids. Their results are
    kept for later texts. Beyond MOST_WORDS words the store keeps the half that
    it met first, since frequent words come early.
    """

    MOST_WORDS = 250_000

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode, self.known = encode, {}

    def __call__(self, texts: list[list[str]]) -> pa.ListArray:
        if len(self.known) > self.MOST_WORDS:
            self.known = dict(itertools.islice(self.known.items(), self.MOST_WORDS // 2))
        known = self.known
        new = list(set().union(*texts).difference(known))
        known.update(zip(new, self.encode(new), strict=True))
        ids = [b"".join(map(known.__getitem__, words)) for words in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        values = np.frombuffer(b"".join(ids), np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
