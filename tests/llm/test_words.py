import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm import token_files
from tessera.llm.texts import WordIds, tokenizer_file


def test_a_full_store_keeps_the_words_that_it_met_first(monkeypatch):
    monkeypatch.setattr(WordIds, "MOST_WORDS", 4)
    coded = []

    def encode(words: list[str]) -> list[bytes]:
        coded.extend(words)
        return [len(w).to_bytes(4, "little") for w in words]

    ids = WordIds(encode)
    for word in ("a", "bb", "ccc", "dddd", "eeeee"):
        ids([[word]])
    assert ids([["a", "bb", "ccc"]]).to_pylist() == [[1, 2, 3]]
    assert coded.count("a") == coded.count("bb") == 1 and coded.count("ccc") == 2


def test_split_and_whole_texts_have_the_tokenizers_ids():
    content = tokenizer_file("byte_bpe_50k.json")
    # made up: a special token inside a text, and scripts that are split by the tokenizer itself
    texts = ["It's 12 words,  and\n more", None, "a<|endoftext|> b", "", "漢字 und Ελλάδα 　x", "It's again"]
    known = Tokenizer.from_str(content)
    for part in (texts, texts[:1], texts[2:]):
        want = [known.encode(t or "", add_special_tokens=False).ids for t in part]
        assert token_files._encoder(content)(pa.array(part, pa.string())).to_pylist() == want
