"""Sequence packing: every id is there once, sequences have no holes, and few are used."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.texts import tokenizer_file


def _filled(runs: np.ndarray, n_sequences: int, room: int) -> np.ndarray:
    """Tokens in each sequence; fails where two pieces overlap or a hole is left."""
    sequences = [[] for _ in range(n_sequences)]
    for length, _, n, first, offset in runs.tolist():
        for at in range(first, first + n):
            sequences[at].append((offset, length))
    for pieces in sequences:
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert 0 < end <= room
    return sequences


@pytest.mark.parametrize("seed", range(5))
def test_runs_place_every_piece(seed):
    draw = np.random.default_rng(seed)
    lengths = np.minimum(draw.geometric(1 / 30, 3000) + draw.integers(0, 9, 3000), 128)
    counts = np.bincount(lengths, minlength=129)
    n, runs = packing.pack_lengths(counts)
    _filled(runs, n, 128)
    for length in np.unique(lengths):
        of = runs[runs[:, 0] == length]
        of = of[np.argsort(of[:, 1])]
        assert (of[:, 1] == np.cumsum(of[:, 2]) - of[:, 2]).all() and of[:, 2].sum() == counts[length]
    assert n == -(-lengths.sum() // 128)  # no packing needs fewer


def test_repeats_use_up_the_lengths():
    counts = np.zeros(11, int)
    counts[[7, 3, 5, 2, 1]] = 40, 50, 20, 30, 10
    patterns = packing.find_patterns(counts, 8)
    assert (patterns.sum(1) == 10).all()
    repeats = packing.fit_repeats(patterns, counts)
    used = np.zeros(11)
    for pattern, n in zip(patterns, repeats, strict=True):
        np.add.at(used, pattern, n)
    assert (repeats >= 0).all() and np.abs(used - counts)[1:].max() < 1


def test_no_or_only_full_pieces():
    assert packing.pack_lengths(np.zeros(9, int))[0] == 0
    counts = np.zeros(9, int)
    counts[8] = 5
    assert packing.pack_lengths(counts)[0] == 5


def test_packed_documents(spark):
    content = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    texts = [None, "", "one two", "a long text " * 40, "a long text " * 40, "one", "x " * 63, "y " * 64]
    rows = [(None if i == 5 else i // 2, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length int").repartition(3)
    pieces = packing.pack(packing.cut(docs, content, room=64), room=64).collect()
    sequences, got = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.start == 64 * p.piece
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        got.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    want = {}
    for doc_id, text, _ in rows:
        want.setdefault(doc_id, []).extend([*library.encode(text or "", add_special_tokens=False).ids, 1])
    assert {i: sorted(ids) for i, ids in got.items()} == {i: sorted(ids) for i, ids in want.items()}
    assert len(sequences) == -(-sum(map(len, want.values())) // 64)
    assert packing.pack(packing.cut(docs.filter("false"), content)).count() == 0
