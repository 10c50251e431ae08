"""Token-id files: every id in as many bits as the vocabulary needs.

A data set is a folder of Parquet files in ascending document order. Each
row is a block of consecutive documents:

    part, before   file number, and ids in the file before this block
    bits           width of one id
    doc_ids, ends  the block's documents and where each ends, in ids
    data           the packed ids, low bits first

The id at position i of a block starts at bit i * bits, so any document
can be read alone and a block unpacks as one numpy operation.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tessera.llm.texts import PLAIN, WordIds, plain_pattern, slices, table, tokenizer_file
from tessera.operators.storage import new_location

END_ID = 0
#: Words whose ids a Python worker keeps.
KEPT_WORDS = 600_000
#: How byte-level tokenizers split a text before merging.
SPLIT = (
    r" ?[\p{L}]+|'(?:[stmd]|re|ve|ll)| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
)
BLOCK = (
    "part int, before bigint, bits int, n_ids bigint, "
    "doc_ids array<bigint>, ends array<bigint>, data binary"
)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """`ids` (non-negative, below 2**bits) in `bits` bits each, low bits first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions start to stop as little-endian 32-bit integers."""
    if bits in (8, 16, 32):
        width = bits // 8
        return np.frombuffer(data, f"<u{width}", stop - start, start * width).astype("<u4")
    first = start * bits // 8
    raw = np.frombuffer(data, np.uint8, -(-stop * bits // 8) - first, first)
    flat = np.unpackbits(raw, bitorder="little")[start * bits - first * 8 :]
    each = np.zeros((stop - start, 32), np.uint8)
    each[:, :bits] = flat[: (stop - start) * bits].reshape(-1, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


@functools.cache
def _encoder(content: str) -> Callable[[pa.Array], pa.ListArray]:
    """One encoder for all tasks of a Python worker, since they meet the same words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    # words are split already, and looking for places to split them takes a fifth of the time
    of_words = Tokenizer.from_str(content)
    of_words.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    find, whole = plain_pattern(SPLIT).findall, []

    def split(text: str | None) -> list[str]:
        if not text:
            return []
        if PLAIN.fullmatch(text) and not any(s in text for s in special):
            return find(text)
        whole.append(text)
        return [text]

    def encode(words: list[str]) -> list[bytes]:
        coder = tokenizer if whole else of_words
        whole.clear()
        return [array("i", c.ids).tobytes() for c in coder.encode_batch_fast(words, add_special_tokens=False)]

    ids = WordIds(encode)
    ids.MOST_WORDS = KEPT_WORDS
    return lambda texts: ids([split(t) for t in texts.to_pylist()])


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode `docs` (doc_id, text) and write them to `path` in ascending doc_id order.

    tokenizer: content of a tokenizers JSON file with byte-level BPE. `end_id`
    follows each document; null and empty texts have only that id. Rows that
    repeat a doc_id are each written, side by side.
    """
    size = Tokenizer.from_str(tokenizer).get_vocab_size()
    bits = max(1, (size - 1).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, 1):
                ids = encode(rows.column(1))
                ends = ids.offsets.to_numpy()[1:]
                flat = np.insert(ids.values.to_numpy(), ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                block = {
                    "part": part,
                    "before": before,
                    "bits": bits,
                    "n_ids": len(flat),
                    "doc_ids": rows.column(0).to_pylist(),
                    "ends": ends.tolist(),
                    "data": pack(flat, bits),
                }
                before += len(flat)
                yield pa.RecordBatch.from_pylist([block], _BLOCK)

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK).write.parquet(path)


_BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("bits", pa.int32()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("data", pa.binary()),
    ]
)
_TOKENS = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token data set: doc_id, start, n_tokens, ids.

    start counts the ids of all documents before; ids are little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # one row per file: few, and each far smaller than the file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    file_start = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    starts = files.select("part", file_start.alias("file_start"))
    placed = blocks.join(F.broadcast(starts), "part").select(
        (F.col("file_start") + F.col("before")).alias("start"), "bits", "doc_ids", "ends", "data"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, bits, doc_ids, ends, data = (c[i].as_py() for c in batch.columns)
                bounds = np.array([0, *ends])
                flat = unpack(data, bits, 0, ends[-1])
                ids = [flat[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                columns = [doc_ids, start + bounds[:-1], np.diff(bounds), ids]
                arrays = [pa.array(c, f.type) for c, f in zip(columns, _TOKENS, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=_TOKENS)

    return placed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and list what is there."""
    path = new_location(spark, "tokens")
    write_tokens(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
