"""Encode and decode texts with a byte-level BPE vocabulary.

Most words need no merging: the greedy longest-match split of a word is what merging
gives whenever every two neighbouring tokens are compatible, that is, when merging their
joined bytes gives these two tokens again.  So words are first split greedily, all
neighbouring pairs are looked up together in a table of known verdicts, and only words with
an incompatible pair are merged step by step.

The vocabulary is a tokenizer file (JSON) with a byte-level BPE model; the words,
control tokens and ids are those of that file.  Texts and tokens are held in small
groups, so memory does not grow with the table.

Edge cases: a null text is encoded as an empty one.  The strings of control tokens inside a
text become those tokens.  Repeated rows are encoded alike.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split of byte-level BPE vocabularies: contractions, letters, digits, other signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts are worked on in groups of about so many characters; beyond so many known words, those not in the group at hand are forgotten.
GROUP_CHARS = 1 << 21
KNOWN_WORDS = 1_000_000
SEPARATOR = chr(256)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 signs stand for themselves, the other bytes for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and control tokens of a tokenizer file, with what has been learnt about words so far."""

    def __init__(self, model: str):
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(model)
        letters = byte_letters()
        self.letters = {b: c for c, b in letters.items()}
        self.tokenizer = Tokenizer.from_str(model)
        self.model = self.tokenizer.model
        raw = lambda token: bytes(letters[c] for c in token)
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        control = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*self.ids.values(), *control.values()]) + 1
        self.bytes: list[bytes] = [b""] * size
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in control.items())]:
            self.bytes[i] = token
        self.size = size
        self.tokens = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.tokens.add_word(token.decode("latin-1"), i)
        self.tokens.make_automaton()
        self.split = regex.compile(PATTERN).findall
        self.control = regex.compile("(" + "|".join(map(regex.escape, sorted(control, key=len, reverse=True))) + ")") if control else None
        self.control_ids = {t: np.array([i], dtype="<u4").tobytes() for t, i in control.items()}
        self.words: dict[str, bytes] = {}
        self.pairs, self.verdicts = np.array([], dtype=np.int64), np.array([], dtype=bool)

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE of one word, merged step by step."""
        return [t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.letters))]

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy split of all words into the longest tokens: the tokens, and how many each word has."""
        # One pass over the joined words; no token holds the separator, and every byte is a token.
        joined = SEPARATOR.join([w.decode("latin-1") for w in words]) + SEPARATOR
        found = np.array(list(self.tokens.iter_long(joined)), dtype=np.int64).reshape(-1, 2)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
        upto = np.searchsorted(found[:, 0], ends)
        return found[:, 1], np.diff(upto, prepend=0)

    def compatible(self, pairs: np.ndarray) -> np.ndarray:
        """For each pair (first id x size + second id): does merging the joined bytes give the pair again?"""
        new = np.setdiff1d(pairs, self.pairs)
        if len(new):
            verdicts = [self.merge(self.bytes[a] + self.bytes[b]) == [a, b] for a, b in zip((new // self.size).tolist(), (new % self.size).tolist())]
            order = np.argsort(known := np.concatenate([self.pairs, new]))
            self.pairs, self.verdicts = known[order], np.concatenate([self.verdicts, verdicts]).astype(bool)[order]
        return self.verdicts[np.searchsorted(self.pairs, pairs)]

    def learn(self, words: list[str]) -> None:
        """Add the encoding of each new word to ``words``."""
        raw = [w.encode() for w in words]
        tokens, counts = self.propose(raw)
        word = np.repeat(np.arange(len(words)), counts)
        inside = np.flatnonzero(word[1:] == word[:-1])
        wrong = inside[~self.compatible(tokens[inside] * self.size + tokens[inside + 1])] if len(inside) else inside
        packed, ends = tokens.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
        self.words.update(zip(words, (packed[a:b] for a, b in zip([0, *ends], ends))))
        for i in np.unique(word[wrong]).tolist():
            merged = self.merge(raw[i])
            self.words[words[i]] = struct.pack(f"<{len(merged)}I", *merged)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        parts = [self.control.split(t) if self.control else [t] for t in texts]
        split = [[[p] if p in self.control_ids else self.split(p) for p in ps] for ps in parts]
        if len(self.words) > KNOWN_WORDS:
            self.words = {w: self.words[w] for ps in split for p in ps for w in p if w in self.words}
        known = self.words
        known.update(self.control_ids)
        new = {w for ps in split for p in ps for w in p if w not in known}
        if new:
            self.learn(list(new))
        return [b"".join([known[w] for p in ps for w in p]) for ps in split]

    def decode(self, ids: bytes) -> bytes:
        """The text of little-endian 32-bit ids in UTF-8; bytes that are no text become the replacement sign."""
        token = self.bytes
        out = b"".join([token[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])
        return out.decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def vocabulary(model: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's content, kept while the Python worker lives."""
    return Vocabulary(model)


def encode(text: Column, model: str) -> Column:
    """Token ids of ``text`` as one binary of little-endian 32-bit integers, with the tokenizer file's content ``model``."""

    def run(texts: pa.Array) -> pa.Array:
        vocab, out, group, size = vocabulary(model), [], [], 0
        for value in texts:
            group.append(value.as_py() or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                out += vocab.encode(group)
                group, size = [], 0
        return pa.array(out + vocab.encode(group), pa.binary())

    return F.arrow_udf(run, "binary")(text)


def decode(ids: Column, model: str) -> Column:
    """The text of token ids as ``encode`` gives them."""

    def run(values: pa.Array) -> pa.Array:
        vocab = vocabulary(model)
        return pa.array([vocab.decode(v.as_py() or b"") for v in values], pa.binary()).cast(pa.string())

    return F.arrow_udf(run, "string")(ids)


def token_count(ids: Column) -> Column:
    """Number of tokens in ids as ``encode`` gives them."""
    return F.floor(F.octet_length(ids) / 4).cast("long")
