"""Alignment of two tokenizers on the same texts: which of their tokens cover the same bytes.

A is a byte-level tokenizer of the tokenizers library, B a sentencepiece model.
Both read a text with a space before it. The character offsets of A and the
spans of B say where tokens end. Where a token is less than a character, or a
span leaves out a space, the bytes that the tokens decode to give the exact end.

Cuts at which tokens of both end divide a text into groups. A link is a pair
of an A and a B token that share a byte.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.bpe import _byte_characters
from tessera.llm.texts import append_columns, table, tokenizer_file
from tessera.operators.joins import broadcast_if_small
from tessera.operators.storage import new_location

#: Pairs of ids whose document counts are sent to every task, at most; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
#: Parts of texts encoded at once, and kept for later texts.
TOGETHER, MOST_PARTS = 2000, 500_000

ALIGNMENT = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<int>"
)
#: groups, tokens of A, tokens of B, number of groups, links as 64-bit pairs
Part = tuple[str, int, int, int, bytes]


def _ends(stops: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes: at the end of their span if it is as long as the token, else by decoded bytes."""
    return np.where(np.diff(stops, prepend=0) == sizes, stops, np.cumsum(sizes))


class Aligner:
    """Aligns texts part by part; tokens of neither vocabulary reach across a space that ends a word."""

    def __init__(self, a: str, b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        byte = {char: i for i, char in enumerate(_byte_characters())}
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte.get(c, 0) for c in token) for token in tokens]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in pieces
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))
        tokens = (token.decode(errors="replace") for token in self.a_bytes + self.b_bytes)
        crossing = any(re.search(r"[\w!-~\ufffd] ", token) for token in tokens)
        self.cut = None if crossing else re.compile(r"(?<=[\w!-~])(?= )")
        #: Each id as text with the mark that may follow: within a group, after its last A and its last B token.
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]
        self.known: dict[str, Part | None] = {}

    def _align(self, parts: list[str]) -> Iterator[Part | None]:
        """The alignment of each part; None if its tokens don't decode to it."""
        text = "".join(parts)
        raw = text.encode()
        coded, pieces = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="proto").pieces
        a, b = coded.ids, [piece.id for piece in pieces]
        if any(b"".join(map(of.__getitem__, ids)) != raw for of, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            half = len(parts) // 2
            for some in (parts[:half], parts[half:]) if half else ():
                yield from self._align(some)
            if not half:
                yield None
            return
        chars = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
        a_ends = _ends(np.append(chars, len(raw))[[stop for _, stop in coded.offsets]], self.a_sizes[a])
        b_ends = _ends(np.array([piece.end for piece in pieces]) + 1, self.b_sizes[b])
        a, b = np.array(a), np.array(b)

        # tokens in the order of the groups, each with the mark that follows it there
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        ends, side = np.concatenate([a_ends, b_ends]), np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, np.searchsorted(cuts, ends)))
        closes = np.isin(ends, cuts, assume_unique=False)
        written = np.concatenate([a, b]) * 3 + closes * (1 + side)
        tokens = list(map(self.written.__getitem__, written[order].tolist()))

        first = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), "right")
        last = np.searchsorted(np.append(0, b_ends[:-1]), a_ends)
        n = last - first
        upto = np.append(0, np.cumsum(n))
        at = np.arange(upto[-1]) + np.repeat(first - upto[:-1], n)
        links = (np.repeat(a, n) * len(self.b_bytes) + b[at]).tobytes()

        stops = np.cumsum([len(part.encode()) for part in parts])
        g = [0, *np.searchsorted(cuts, stops, "right").tolist()]
        ai, bi = ([0, *np.searchsorted(ends, stops, "right").tolist()] for ends in (a_ends, b_ends))
        li = (upto[ai] * 8).tolist()
        for i in range(len(parts)):
            j = i + 1
            yield "".join(tokens[ai[i] + bi[i] : ai[j] + bi[j]]), ai[j] - ai[i], bi[j] - bi[i], g[j] - g[i], links[li[i] : li[j]]

    def _text(self, parts: list[str]) -> tuple:
        """The values of ALIGNMENT for one text."""
        found = [self.known[part] for part in parts]
        if not found or None in found:
            return 0, 0, 0, 0, "", [], []
        groups, n_a, n_b, n_groups, links = zip(*found, strict=True)
        links = np.frombuffer(b"".join(links), np.int64)
        pairs, times = np.unique(links, return_counts=True)
        return sum(n_a), sum(n_b), sum(n_groups), len(links), "".join(groups)[:-1], pairs, times

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        cut = self.cut.split if self.cut else lambda text: [text]
        split = [cut(" " + text) if text else [] for text in texts.to_pylist()]
        if len(self.known) > MOST_PARTS:
            self.known.clear()
        new = list({part for parts in split for part in parts if part not in self.known})
        for i in range(0, len(new), TOGETHER):
            some = new[i : i + TOGETHER]
            self.known.update(zip(some, self._align(some), strict=True))
        columns = zip(*map(self._text, split), strict=True)
        types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        return [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]


def align(docs: DataFrame, a: str, b: bytes, text: str = "text") -> DataFrame:
    """`docs` with the columns of ALIGNMENT for a text column; columns with these names are replaced.

    a: content of a tokenizers JSON file with byte-level BPE. b: content of a
    sentencepiece model. groups reads `a1,a2|b1;a3|b2,b3`: ids of A and of B in
    order. pairs holds each linked pair once, as A id * size of B + B id, and times how
    often it occurs. Texts that are null, empty, or not what their tokens
    decode to, have no tokens. Special tokens in a text are plain text.
    """
    return append_columns(docs, ALIGNMENT, lambda: Aligner(a, b), text)


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """pair, n_docs (rows of `aligned` that hold it) and best: no pair of the same A id is in more rows."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs"))
    a = F.floor(F.col("pair") / b_size).alias("a")
    top = counts.groupBy(a).agg(F.max("n_docs").alias("top"))
    return counts.withColumn("a", a).join(top, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("top")).alias("best"))


def score_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """`aligned` with n_best, its links that are best for their A id, and count_sum, the documents of each link added up.

    The rows are stored once without their groups and the pairs counted over all of them.
    """
    spark = aligned.sparkSession
    path = f"{new_location(spark, 'alignment')}/aligned"
    aligned.drop("n_best", "count_sum").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    counts_path = f"{new_location(spark, 'alignment')}/pairs"
    pair_counts(stored, b_size).write.parquet(counts_path)
    counts = broadcast_if_small(spark.read.parquet(counts_path), BROADCAST_PAIRS)
    links = stored.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    scores = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")]
    own = [F.col(f"`{c}`") for c in stored.columns if c != "row"]
    return stored.join(sums, "row", "left").select(*own, *scores)


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, with the weight of their links."""
    a = tokenizer_file("byte_bpe_50k.json")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        b = f.read()
    docs = align(table(spark, sf_dir, "documents").select("doc_id", "text"), a, b)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    slim = docs.withColumn("groups_sha256", digest).drop("text", "groups")
    size = SentencePieceProcessor(model_proto=b).get_piece_size()
    return score_links(slim, size).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
