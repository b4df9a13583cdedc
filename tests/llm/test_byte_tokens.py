"""Tokens from ranks against the tiktoken library, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import byte_tokens
from orderlens.llm.queries import tokenizer_file

# The words that rank files are made for: contractions, letters, digits, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["'", "s", "t", "re", "ve", "m", "ll", "d", " ", "  ", "\n", "\t", "\xa0", "é", "1", "²", "#", "!", "🙂", "中", "a", "\0", "R", "\x1c", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file(name="byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    table = byte_tokens.rank_table(ranks)
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table.ids, special_tokens={}).encode_ordinary


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_random_texts(ranks, library):
    table, rng = byte_tokens.rank_table(ranks), random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    raw = [t.encode() for t in texts]
    ids = table.encode(raw)
    assert ids == [packed(library(t)) for t in texts]
    assert [table.decode(i, table.offsets(i)) for i in ids] == raw


def test_every_code_point_and_very_long_words(ranks, library):
    table, rng = byte_tokens.rank_table(ranks), random.Random(2)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    texts = [every, "a" * 5000, "=" * 3000 + "x", " " * 1000, "".join(rng.choice("abcdefgh") for _ in range(9000))]
    assert table.encode([t.encode() for t in texts]) == [packed(library(t)) for t in texts]


def test_forgotten_words_are_learnt_again(ranks, monkeypatch):
    monkeypatch.setattr(byte_tokens, "KNOWN_WORDS", 3)
    table = byte_tokens.Ranks(ranks)
    texts = [b"one two three four five", b"two three", b"one six"]
    assert [table.encode([t])[0] for t in texts] == table.encode(texts)


def test_columns_with_null_and_empty_texts(spark, ranks, library):
    texts = ["it's 5 o'clock", None, "", "\n\n x", "it's 5 o'clock"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "ids int, text string")
    tokens = rows.select("ids", byte_tokens.encode(F.col("text"), ranks).alias("t"))
    for r in tokens.select("ids", "t", byte_tokens.decode(F.col("t"), ranks).alias("back")).collect():
        text = texts[r["ids"]] or ""
        assert (bytes(r["t"]["ids"]), bytes(r["back"])) == (packed(library(text)), text.encode())
    assert tokens.limit(0).count() == 0
