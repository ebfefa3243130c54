"""Counting the tokens of texts without making their ids.

A byte-pair tokenizer cuts a text into pre-tokens (words, digits, punctuation) and each of
these into pieces on its own. So each Python worker counts the pieces of a pre-token once,
remembers them, and adds them up by the pre-token frequencies of every document.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.common import text_function

#: Distinct pre-tokens whose piece counts a Python worker remembers.
REMEMBERED = 300_000
#: Up to this character, composed form is the text itself, lower case needs no context, and all
#: versions of Unicode agree on letters and digits.
_SIMPLE = regex.compile("[^\\x00-\\u017f]")
_SPACE = regex.compile(r"\s+")


class PieceCounter:
    """Token counts as the tokenizer of ``definition`` (the text of its JSON file) gives them.

    It serves tokenizers that normalise the text and then split it by one pattern.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

        layout = json.loads(definition)
        whole = Tokenizer.from_str(definition)
        self.normalize = whole.normalizer.normalize_str
        self.pieces = Tokenizer.from_str(definition)
        self.pieces.normalizer = normalizers.Sequence([])
        self.pieces.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        split = layout["pre_tokenizer"]["pretokenizers"][0]
        self.pre_token = regex.compile(split["pattern"]["Regex"])
        # The library knows letters and digits by another version of Unicode than ``regex`` does.
        self.split = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        special = [token["content"] for token in layout["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text)
        frequencies: Counter[str] = Counter()
        for part in parts:
            if _SIMPLE.search(part):
                frequencies.update(token for token, _ in self.split.pre_tokenize_str(self.normalize(part)))
            else:
                frequencies.update(self.pre_token.findall(part.lower()))
        known = self.known
        if new := [token for token in frequencies if token not in known]:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(frequencies)
            encoded = self.pieces.encode_batch_fast(new, add_special_tokens=False)
            known.update(zip(new, map(len, encoded), strict=True))
        # Each special string in the text, between two parts, is one token.
        return len(parts) - 1 + sum(n * known[token] for token, n in frequencies.items())


def with_token_count(
    documents: DataFrame, tokenizer_file: str, *, text: str = "text", into: str = "n_tokens"
) -> DataFrame:
    """``documents`` with the number of tokens of each whole text in ``into``.

    Special strings inside a text count as the special tokens they name; no begin or end
    tokens are added. NULL and empty texts have 0 tokens. A column already named ``into``
    is replaced. ``tokenizer_file`` is read here, so executors need no access to it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def make():
        counter = PieceCounter(definition.value)
        return lambda value: (counter.count(value),)

    return documents.withColumn(into, text_function(make, "n long")(F.col(text))["n"])
