"""Tokenizer alignment against a plain version that compares decoded bytes token by token."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import alignment
from tessera.llm.texts import tokenizer_file

TEXTS = [
    None,
    "",
    "Hello there, world! It's unbelievably tokenised.",
    "Hello there, world! It's unbelievably tokenised.",
    " two  spaces,\n\n a tab\tand an end ",
    "Größe 日本語 \N{THUMBS UP SIGN}\N{EMOJI MODIFIER FITZPATRICK TYPE-4} naïve é",
    "<|endoftext|> <s> </s> <0x41>",
    "a mark ▁ that decodes to a space",
    "x",
    " ",
    "antidisestablishmentarianism " * 300,
    "nospaces" * 500,
]


@pytest.fixture(scope="module")
def models():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return tokenizer_file("byte_bpe_50k.json"), f.read()


def _tokens(models, text):
    """Ids with the bytes that each token covers, for both tokenizers; none where they don't fit the text."""
    a, b = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    shown = {c: i for i, c in enumerate(alignment._byte_characters())}
    sides = [
        [(i, bytes(map(shown.get, a.id_to_token(i)))) for i in a.encode(" " + text, add_special_tokens=False).ids],
        [
            (i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text)
        ],
    ]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return [], []
    spans = []
    for side in sides:
        end, found = 0, []
        for i, token in side:
            found.append((i, end, end + len(token)))
            end += len(token)
        spans.append(found)
    return spans


def _plain(models, text):
    """groups and links of one text."""
    a, b = _tokens(models, text) if text else ([], [])
    cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
    groups, start = [], 0
    for cut in cuts:
        inside = [",".join(str(i) for i, _, end in side if start < end <= cut) for side in (a, b)]
        groups.append("|".join(inside))
        start = cut
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    return len(a), len(b), len(groups), ";".join(groups), links


def test_alignment_and_scores(spark, models):
    rows = [(None if i == 8 else i // 2, text, "old") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, groups string").repartition(3)
    size = SentencePieceProcessor(model_proto=models[1]).get_piece_size()
    aligned = alignment.align(docs, *models)
    assert aligned.filter("false").count() == alignment.score_links(aligned.filter("false"), size).count() == 0
    want = [_plain(models, text) for text in TEXTS]
    counts = Counter(link for *_, links in want for link in set(links))
    top = {}
    for (a, _), n in counts.items():
        top[a] = max(n, top.get(a, 0))
    expected = sorted(
        (str(text), n_a, n_b, n_groups, len(links), groups, sum(counts[x] == top[x[0]] for x in links), sum(counts[x] for x in links))
        for text, (n_a, n_b, n_groups, groups, links) in zip(TEXTS, want, strict=True)
    )
    got = alignment.score_links(aligned, size).collect()
    found = [(str(r.text), r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in got]
    assert sorted(found) == expected
    assert sum(n_a == 0 for n_a, *_ in want) == 3  # null, empty, and the mark that a piece shows as a space
