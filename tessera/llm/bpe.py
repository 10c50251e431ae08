"""Byte-pair encoding and decoding with the merges of a tokenizer file.

The adjacent pairs of a word are the leaves of a segment tree whose nodes
hold the least (rank, position). The root names the leftmost lowest-rank
merge; a merge updates three leaves and the nodes above them, until no pair
can merge. Trees of many words are worked on together as numpy arrays.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.texts import (
    PLAIN,
    WordIds,
    append_columns,
    plain_pattern,
    table,
    tokenizer_file,
)

#: Tree leaves handled at once.
_LEAVES = 1 << 19
_NONE = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class PairMerger:
    """Merges the bytes of words into token ids."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pad = max(vocab.values()) + 1
        self.inner = np.array([vocab[c] for c in _byte_characters()], np.int64)
        self.last = np.array([vocab[c + suffix] for c in _byte_characters()], np.int64)
        keys = np.array([vocab[a] * (self.pad + 1) + vocab[b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        key = left * (self.pad + 1) + right
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[found] == key, self.order[found] * width + at, _NONE)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most `width` bytes; width is a power of two."""
        raw = b"".join([w.ljust(width, b"\0") for w in words])
        sizes = np.array(list(map(len, words)))
        rows = np.arange(len(words))
        ids = np.full((len(words), width + 1), self.pad)
        ids[:, :width] = self.inner[np.frombuffer(raw, np.uint8).reshape(-1, width)]
        ids[np.arange(width + 1) >= sizes[:, None]] = self.pad
        ends = np.frombuffer(b"".join([w[-1:] for w in words]), np.uint8)
        ids[rows, sizes - 1] = self.last[ends]
        after = np.tile(np.arange(1, width + 2), (len(words), 1))
        before = after - 2
        tree = np.full((len(words), 2 * width), _NONE)
        tree[:, width:] = self._leaf(ids[:, :-1], ids[:, 1:], np.arange(width), width)
        half = width // 2
        while half:
            below = tree[:, 2 * half : 4 * half]
            tree[:, half : 2 * half] = np.minimum(below[:, ::2], below[:, 1::2])
            half //= 2
        row = rows[tree[:, 1] < _NONE]
        while row.size:
            rank, i = np.divmod(tree[row, 1], width)
            gone = after[row, i]
            right = after[row, gone]
            ids[row, i], ids[row, gone] = self.merged[rank], self.pad
            after[row, i], before[row, right] = right, i
            left = before[row, i]
            tree[row, width + gone] = _NONE
            tree[row, width + i] = self._leaf(ids[row, i], ids[row, right], i, width)
            inner = left >= 0
            r, a, b = row[inner], left[inner], i[inner]
            tree[r, width + a] = self._leaf(ids[r, a], ids[r, b], a, width)
            node = width + np.stack([i, gone, np.where(inner, left, i)])
            while node[0, 0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] < _NONE]
        kept = ids != self.pad
        flat = ids[kept].astype(np.int32).tobytes()
        stops = np.cumsum(kept.sum(1) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def __call__(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        raw = [w.encode() for w in words]
        widths = np.array([max(2, 1 << (len(w) - 1).bit_length()) for w in raw])
        out = np.empty(len(raw), object)
        for width in np.unique(widths).tolist():
            of = np.flatnonzero(widths == width)
            step = max(1, _LEAVES // width)
            for at in range(0, len(of), step):
                part = of[at : at + step]
                out[part] = self._merge([raw[i] for i in part], width)
        return out.tolist()


class WordSplitter:
    """Normalises texts and splits them into the words that are merged on their own.

    Special tokens in a text count as words of their own, as in the tokenizer.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find = plain_pattern(split).findall
        self.bytes = {c: b for b, c in enumerate(_byte_characters())}

    def _words(self, text: str) -> list[str]:
        if PLAIN.fullmatch(text):
            return self.find(text.lower())
        text = self.tokenizer.normalizer.normalize_str(text)
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(map(self.bytes.__getitem__, w)).decode() for w, _ in found]

    def __call__(self, text: str | None) -> list[str]:
        if not text:
            return []
        if "<" not in text or not self.special:
            return self._words(text)
        parts = self.marks.split(text)
        return [w for p in parts for w in ([p] if p in self.special else self._words(p))]


def _encoder(content: str) -> Callable[[pa.Array], list[pa.Array]]:
    split, merge = WordSplitter(content), PairMerger(json.loads(content)["model"])
    ids = WordIds(merge)
    special = {w: np.int32(i).tobytes() for w, i in split.special.items()}

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids.known.update(special)
        return [ids([split(t) for t in texts.to_pylist()])]

    return encode


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """`docs` with `ids`, the token ids of a text column.

    tokenizer: content of a tokenizers JSON file with a byte-level BPE model
    that splits text by a pattern. Null and empty texts have no ids.
    """
    return append_columns(docs, "ids array<int>", lambda: _encoder(tokenizer), text)


def decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`docs` with `decoded`, the text of the token ids in `ids`.

    The file names no decoder, so the tokens stand with a space between them.
    """
    known = Tokenizer.from_str(tokenizer)
    names = [known.id_to_token(i) or "" for i in range(known.get_vocab_size())]
    # one string, which Spark splits once while it plans; no token holds the zero character. Spark looks the
    # tokens up itself, so that no second Python worker stands beside that of `encode`
    tokens = F.split(F.lit("\0".join(names)), "\0")
    text = F.array_join(F.transform("ids", lambda i: F.get(tokens, i)), " ")
    return docs.withColumn("decoded", text)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of the decoded text."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = decode(encode(docs, tokenizer).drop("text"), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias(
            "ids_sha256"
        ),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
