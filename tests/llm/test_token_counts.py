import os

import pytest

from ledgerfold.llm import token_counts
from ledgerfold.llm.token_counts import PieceCounter, with_token_count

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [
    None,
    "",
    " \n\t",
    "It's a TEST, isn't it?  12½ ²",
    "<|endoftext|>a<|startoftext|><|endoftext|>",
    "<|ENDOFTEXT|>",
    "ΑΣ ΟΔΟΣ İstanbul ǅ été 漢字かな 🙂🙂",
    "word " * 50_000,
    "x" * 30_000,
    "same",
    "same",
]


needs_file = pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer file")


def by_library(text):
    from tokenizers import Tokenizer

    return len(Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids)


@needs_file
def test_counts_equal_the_library(spark):
    texts = spark.createDataFrame([(t, "x") for t in TEXTS], "text string, n string")
    rows = with_token_count(texts, FILE).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.n_tokens == by_library(row.text)
    assert with_token_count(texts.limit(0), FILE).count() == 0


@needs_file
def test_forgetting_known_pieces_changes_nothing(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    with open(FILE, encoding="utf-8") as file:
        counter = PieceCounter(file.read())
    assert [counter.count(t) for t in TEXTS] == [by_library(t) for t in TEXTS]


@needs_file
def test_every_character_counts_as_the_library_has_it():
    from tokenizers import Tokenizer

    texts = [f"a{chr(c)}1{chr(c)}" for c in range(1, 0x32000) if not 0xD800 <= c < 0xE000]
    with open(FILE, encoding="utf-8") as file:
        counter = PieceCounter(file.read())
    encoded = Tokenizer.from_file(FILE).encode_batch_fast(texts, add_special_tokens=False)
    assert [text for text, known in zip(texts, encoded, strict=True) if counter.count(text) != len(known)] == []
