"""Language identification that also finds where a text changes its language.

Every word gets a score per language from its letter trigrams.  The script of the word, told
by ranges of code points, leaves only languages written in it.  A Viterbi pass over
the words, in which a change of language costs a penalty, gives the likeliest sequence of
languages, hence the spans; the language with the most letters names the text.

Languages, scripts and trigram counts are learnt from all labelled texts.

Edge cases: a text that is null or has no letter is ``und`` with score zero.  Texts without
a label are not learnt from; without any labelled text all are ``und``.  Repeated rows are
judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code points at which the range of a script begins: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic,
# Devanagari, other Indic, Thai and Lao, others, Hangul, others, Latin, Greek, others, kana, Han, others, Hangul, others.
SCRIPT_STARTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x980, 0xE00, 0xF00, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3400, 0xA000, 0xAC00, 0xD7B0])
SCRIPTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 9, 0, 1, 9, 11, 12, 9, 10, 9])
SLOTS = 1 << 16
# Words scored together, and words remembered by a task.
GROUP_WORDS = 400_000
KNOWN_WORDS = 600_000
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Languages, log-probabilities of trigram slots, and which languages use which script."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray
    penalty: float = 12.0


def letter_words(text: str | None) -> list[str]:
    """The words of a text in lower case; signs such as a superscript two are cut out, and a word of nothing else is none."""
    found = (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in _WORD.findall((text or "").lower()))
    return [w for w in found if w]


def trigram_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each letter trigram of the words, spaces around them included, and the trigrams per word."""
    codes = np.frombuffer((" " + "  ".join(words) + " ").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    slots = ((codes[:-2] * np.uint64(0x9E3779B1) ^ codes[1:-1] * np.uint64(0x85EBCA77) ^ codes[2:] * np.uint64(0xC2B2AE3D)) >> np.uint64(13)) % np.uint64(SLOTS)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    # Two of the positions between neighbouring words span both and are left out.
    keep = np.ones(len(slots), dtype=bool)
    gaps = np.cumsum(lengths + 2)[:-1]
    keep[gaps - 2] = keep[gaps - 1] = False
    return slots[keep].astype(np.int64), lengths


def script_of(code_points: np.ndarray) -> np.ndarray:
    """Number of the script of each code point."""
    return SCRIPTS[np.searchsorted(SCRIPT_STARTS, code_points, side="right") - 1]


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: how often each slot (from 0) and each script (from ``SLOTS``) occurs in these texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(*batch.columns):
            if words := letter_words(text.as_py()):
                total = totals.setdefault(lang.as_py(), np.zeros(SLOTS + len(SCRIPTS), dtype=np.int64))
                np.add.at(total, trigram_slots(words)[0], 1)
                np.add.at(total, SLOTS + script_of(np.fromiter((ord(w[0]) for w in words), dtype=np.int64)), 1)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], names=["lang", "slot", "n"])


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (``text``, ``lang``); the driver gets one bounded table per language."""
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).dropna().mapInArrow(_counts, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in rows})
    counts = np.zeros((SLOTS + len(SCRIPTS), len(languages)))
    for r in rows:
        counts[r["slot"], languages.index(r["lang"])] = r["n"]
    trigrams, scripts = counts[:SLOTS] + 0.1, counts[SLOTS:]
    # A language is a candidate for the scripts of a noticeable part of its own words, however rare it is
    # among the texts; a script nobody uses leaves all.
    candidates = scripts >= 0.01 * scripts.sum(axis=0)
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), candidates)


class WordScores:
    """Scores of words per language, remembering the words seen."""

    def __init__(self, model: LanguageModel):
        self.model, self.known, self.scores = model, {}, np.zeros((0, len(model.languages)), dtype=np.float32)

    def of(self, words: list[str]) -> np.ndarray:
        """One row of scores for each word."""
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
            self.scores = self.scores[:0]
        if new := list({*words} - known.keys()):
            slots, lengths = trigram_slots(new)
            scores = np.add.reduceat(self.model.trigrams[slots], np.concatenate(([0], np.cumsum(lengths)[:-1])))
            scores[~self.model.scripts[script_of(np.fromiter((ord(w[0]) for w in new), dtype=np.int64))]] -= 1e4
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.scores = np.concatenate([self.scores, scores])
        return self.scores[np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))]


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Likeliest language of each word; texts of ``lengths`` words stand one after another in ``scores``.

    All texts take each step together, the longest first, so a step is a few array operations.
    """
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    best, came = np.zeros((len(lengths), scores.shape[1]), dtype=np.float64), np.zeros(scores.shape, dtype=np.int16)
    own = np.arange(scores.shape[1])
    for step, n in enumerate(active):
        at, now = starts[:n] + step, best[:n]
        top = now.argmax(axis=1)
        change = now[np.arange(n), top][:, None] - penalty
        moved = change > now
        came[at] = np.where(moved, top[:, None], own)
        best[:n] = np.where(moved, change, now) + scores[at]
    path = np.zeros(len(scores), dtype=np.int16)
    state = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at = starts[: active[step]] + step
        path[at] = state[: active[step]]
        state[: active[step]] = came[at, path[at]]
    return path


def judge(texts: list[str | None], words_of: WordScores) -> list[dict]:
    """``lang``, ``score`` and ``spans`` of each text."""
    found = [letter_words(t) for t in texts]
    lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    languages = words_of.model.languages
    if not languages or not lengths.sum():
        return [{"lang": UNDETERMINED, "score": 0.0, "spans": []} for _ in texts]
    words = [w for ws in found for w in ws]
    path = viterbi(words_of.of(words), lengths, words_of.model.penalty)
    letters = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    out, at = [], 0
    for n in lengths.tolist():
        if not n:
            out.append({"lang": UNDETERMINED, "score": 0.0, "spans": []})
            continue
        mine, size = path[at : at + n], letters[at : at + n]
        share = np.bincount(mine, size, len(languages)) / size.sum()
        cuts = [0, *(np.flatnonzero(np.diff(mine)) + 1).tolist(), n]
        spans = [{"first_word": a, "n_words": b - a, "lang": languages[mine[a]]} for a, b in zip(cuts, cuts[1:])]
        out.append({"lang": languages[int(share.argmax())], "score": float(share.max()), "spans": spans})
        at += n
    return out


def identify(text: Column, model: LanguageModel) -> Column:
    """Structure with the text's main ``lang``, its share of the letters as ``score``, and all ``spans`` in words."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())])))])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words_of = WordScores(model)
        for texts in batches:
            out, group, size = [], [], 0
            for t in texts:
                group.append(t.as_py())
                size += len(group[-1] or "") // 6
                if size >= GROUP_WORDS:
                    out += judge(group, words_of)
                    group, size = [], 0
            yield pa.array(out + judge(group, words_of), kind)

    return F.arrow_udf(run, "lang string, score double, spans array<struct<first_word int, n_words int, lang string>>")(text)
