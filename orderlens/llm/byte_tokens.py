"""Encode and decode texts with a byte-level BPE vocabulary given as ranks.

Words are found without regular expressions.  A table gives each code point its class, and a
small automaton says where a word starts.  What a class does to the automaton is a function from
state to state.  Composing such functions is associative and only few different ones arise, so
they are numbered, composition is a table look-up, and all positions of many texts are scanned
together, in strips that are joined afterwards.

The slices between the starts are looked up among the words seen so far.  New words are merged
together, in each step the best pair of every word.  The byte offset of every token is
kept beside the ids; decoding puts each token's bytes at its offset.

Edge cases: a null text is encoded as an empty one.  Strings of control tokens are ordinary
text.  Repeated rows are encoded alike.  Words of any length are merged whole.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are worked on in groups of about so many bytes; beyond so many known words, those not in the group at hand are forgotten.
GROUP_BYTES = 1 << 21
KNOWN_WORDS = 500_000
# Words beyond this many bytes are merged one by one.
LONG_WORD = 200

# Classes of code points.  A space may open the word after it, other blanks may not.
END, SPACE, BLANK, LETTER, NUMBER, SIGN = range(6)
# What the automaton reads: the class of a code point, seen with what follows it.  The last
# blank before a word is a LINK (a space that opens the word) or a GAP; a SHORT or LONG
# apostrophe is followed by a contraction's one or two letters.
STOP, WHITE, LINK, GAP, ALPHA, DIGIT, OTHER, SHORT, LONG = range(9)
# The contractions' letters after the apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
# States: no word is open; one of blanks; a space waits for its word; a word of letters, digits
# or signs; one or two letters of a contraction are to come.
NONE, BLANKS, WAITS, LETTERS, DIGITS, SIGNS, ONE_MORE, TWO_MORE = range(8)
RUNS = {WHITE: BLANKS, ALPHA: LETTERS, DIGIT: DIGITS, OTHER: SIGNS}


def step(state: int, read: int) -> tuple[int, bool]:
    """The automaton's next state, and whether a word starts here."""
    if read == STOP or read == GAP:
        return NONE, True
    if read == LINK:
        return WAITS, True
    if read == ALPHA and state in (ONE_MORE, TWO_MORE):
        return (NONE if state == ONE_MORE else ONE_MORE), False
    if read in (SHORT, LONG):
        if state not in (WAITS, SIGNS):
            return (ONE_MORE if read == SHORT else TWO_MORE), True
        read = OTHER
    return RUNS[read], state not in (WAITS, RUNS[read])


class Automaton:
    """The automaton's functions from state to state, numbered, with their composition."""

    def __init__(self):
        steps = [tuple(step(s, read)[0] for s in range(8)) for read in range(9)]
        functions = list(dict.fromkeys([tuple(range(8)), *steps]))
        for f in functions:  # grows while it is walked through
            functions += [h for h in dict.fromkeys(tuple(g[s] for s in f) for g in steps) if h not in functions]
        number = {f: i for i, f in enumerate(functions)}
        self.count = len(functions)
        self.step = np.array([number[f] for f in steps], dtype=np.uint16)
        self.compose = np.array([number[tuple(g[s] for s in f)] for f in functions for g in functions], dtype=np.uint16)
        self.from_start = np.array([f[NONE] for f in functions], dtype=np.uint8)
        self.starts = np.array([[step(s, read)[1] for read in range(9)] for s in range(8)])

    def scan(self, functions: np.ndarray, strip: int = 128) -> np.ndarray:
        """The composition of all functions up to each position."""
        n = len(functions)
        padded = np.concatenate([functions, np.zeros(-n % strip, dtype=np.uint16)])
        rows = padded.reshape(-1, strip).T.astype(np.intp)
        for i in range(1, strip):
            rows[i] = self.compose[rows[i - 1] * self.count + rows[i]]
        if rows.shape[1] > 1:
            before = np.concatenate([[0], self.scan(rows[-1].astype(np.uint16))[:-1]]).astype(np.intp)
            rows = self.compose[before * self.count + rows]
        return rows.T.reshape(-1)[:n]

    def word_starts(self, read: np.ndarray) -> np.ndarray:
        """True where a word starts."""
        after = self.from_start[self.scan(self.step[read])]
        return self.starts[np.concatenate([[NONE], after[:-1]]), read]


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """The class of every code point, from the Unicode properties that vocabularies are made with."""
    import regex

    points = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
    table = np.full(len(points), SIGN, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, points):
            table[run.start() : run.end()] = kind
    table[0x20] = SPACE
    return table


def readings(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the automaton reads at each code point; ``ends`` are the positions between texts."""
    kind = classes()[points]
    kind[ends] = END
    points = np.where(kind == END, 0, points)
    read = np.array([STOP, WHITE, WHITE, ALPHA, DIGIT, OTHER], dtype=np.uint8)[kind]
    one, two = np.append(points[1:], 0), np.append(points[2:], [0, 0])
    before_word = np.append(kind[1:], END) >= LETTER
    read[(kind == SPACE) & before_word] = LINK
    read[(kind == BLANK) & before_word] = GAP
    quotes = np.flatnonzero(points == ord("'"))
    one, two = one[quotes], two[quotes]
    read[quotes[np.isin(one, [ord(c) for c in SHORT_ENDINGS])]] = SHORT
    for a, b in LONG_ENDINGS:
        read[quotes[(one == ord(a)) & (two == ord(b))]] = LONG
    return read


class Ranks:
    """The tokens of a rank file, with the encodings of the words seen so far."""

    def __init__(self, ranks: str):
        pairs = map(str.split, ranks.splitlines())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.size = max(self.ids.values()) + 1
        tokens = [b""] * self.size
        for token, i in self.ids.items():
            tokens[i] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.single = np.array([self.ids[bytes([b])] for b in range(256)])
        # All pairs of tokens that join into a token, and that token, which is also the pair's rank.
        ids = self.ids
        joins = [(ids[t[:k]] * self.size + ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        self.pairs, self.joined = np.array(sorted(joins), dtype=np.int64).reshape(-1, 2).T.copy()
        self.automaton = Automaton()
        self.words: dict[bytes, bytes] = {}

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, ``size`` for pairs that join into none."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], self.size)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Exact pair merging of all ``words`` together: each step joins the best pair of every word."""
        token = self.single[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        out: list[bytes] = [b""] * len(words)
        last = np.append(word[1:] != word[:-1], True)
        rank = np.where(last, self.size, self.pair_ranks(token, np.append(token[1:], 0)))
        while len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            counts = np.diff(first, append=len(word))
            best = np.minimum.reduceat(rank, first)
            done = best == self.size
            if done.any():
                packed = token.astype("<u4").tobytes()
                for w, a, n in zip(word[first[done]].tolist(), (first[done] * 4).tolist(), (counts[done] * 4).tolist()):
                    out[w] = packed[a : a + n]
                left = np.repeat(~done, counts)
                token, word, rank = token[left], word[left], rank[left]
                best, counts = best[~done], counts[~done]
                if not len(word):
                    break
            # The leftmost of equally good pairs is joined.
            hits = np.flatnonzero(rank == np.repeat(best, counts))
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])]
            token[hits] = rank[hits]
            left = np.ones(len(word), dtype=bool)
            left[hits + 1] = False
            hits = hits - np.arange(len(hits))
            token, word, rank = token[left], word[left], rank[left]
            around = np.concatenate([hits, hits[hits > 0] - 1])
            after = np.minimum(around + 1, len(word) - 1)
            inside = (after > around) & (word[after] == word[around])
            rank[around] = np.where(inside, self.pair_ranks(token[around], token[after]), self.size)
        return out

    def merge_long(self, word: bytes) -> bytes:
        """Exact pair merging of one word of any length, with a queue of its pairs."""
        ids, ends, before = self.ids, list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        # Piece i is word[i : ends[i]]; 0 marks pieces that were joined to the one before.
        queue: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and ends[i] < len(word):
                end = ends[ends[i]]
                rank = ids.get(word[i:end])
                if rank is not None:
                    heapq.heappush(queue, (rank, i, end))

        for i in range(len(word)):
            offer(i)
        while queue:
            _, i, end = heapq.heappop(queue)
            if not ends[i] or ends[i] == len(word) or ends[ends[i]] != end:
                continue
            ends[ends[i]] = 0
            ends[i] = end
            if end < len(word):
                before[end] = i
            offer(i)
            offer(before[i])
        return np.array([ids[word[i:end]] for i, end in enumerate(ends) if end], dtype="<u4").tobytes()

    def learn(self, words: list[bytes]) -> None:
        """Add the encoding of each new word to ``words``."""
        merged = []
        for w in words:
            if w in self.ids:
                self.words[w] = np.uint32(self.ids[w]).tobytes()
            elif len(w) > LONG_WORD:
                self.words[w] = self.merge_long(w)
            else:
                merged.append(w)
        self.words.update(zip(merged, self.merge(merged)))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        joined = b"\0".join(texts) + b"\0"
        points = np.frombuffer(joined.decode().encode("utf-32-le"), dtype="<u4")
        at = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) & 0xC0 != 0x80)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        cuts = at[self.automaton.word_starts(readings(points, np.searchsorted(at, ends)))]
        bounds = cuts.tolist()
        words = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
        # Words of text i lie between the separators before and after it.
        upto = np.searchsorted(cuts, ends).tolist()
        since = [0, *(i + 1 for i in upto)]
        if len(self.words) > KNOWN_WORDS:
            self.words = {w: self.words[w] for w in {*words} if w in self.words}
        known = self.words
        new = [w for w in {*words} if w not in known]
        if new:
            self.learn(new)
        return [b"".join(map(known.__getitem__, words[a:b])) for a, b in zip(since, upto)]

    def offsets(self, ids: bytes) -> bytes:
        """The byte at which each token starts in its text."""
        lengths = self.lengths[np.frombuffer(ids, dtype="<u4")]
        return (np.cumsum(lengths) - lengths).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes of a text: each token's bytes at its offset."""
        token, to = np.frombuffer(ids, dtype="<u4"), np.frombuffer(offsets, dtype="<u4").astype(np.int64)
        lengths = self.lengths[token]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out = np.zeros(int((to + lengths).max(initial=0)), dtype=np.uint8)
        out[np.repeat(to, lengths) + within] = self.bytes[np.repeat(self.starts[token], lengths) + within]
        return out.tobytes()


@lru_cache(maxsize=2)
def rank_table(ranks: str) -> Ranks:
    """The vocabulary of a rank file's content, kept while the Python worker lives."""
    return Ranks(ranks)


def encode(text: Column, ranks: str) -> Column:
    """``ids`` of the tokens of ``text`` and their byte ``offsets``, both as little-endian 32-bit integers.

    ``ranks`` is the content of a rank file: a token in base 64 and its rank on each line.
    """

    def run(texts: pa.Array) -> pa.Array:
        table, out, group, size = rank_table(ranks), [], [], 0
        for value in texts.cast(pa.binary()):
            group.append(value.as_py() or b"")
            size += len(group[-1])
            if size >= GROUP_BYTES:
                out += table.encode(group)
                group, size = [], 0
        if group:
            out += table.encode(group)
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()), pa.array(map(table.offsets, out), pa.binary())], ["ids", "offsets"])

    return F.arrow_udf(run, "ids binary, offsets binary")(text)


def decode(tokens: Column, ranks: str) -> Column:
    """The bytes of a text from its tokens as ``encode`` gives them; null for null."""

    def run(values: pa.Array) -> pa.Array:
        table = rank_table(ranks)
        return pa.array([v and table.decode(v["ids"], v["offsets"]) for v in values.to_pylist()], pa.binary())

    return F.arrow_udf(run, "binary")(tokens)
