"""Row-level pieces of the corpus operators against plain versions, without Spark."""

from __future__ import annotations

import itertools
import os
import random
import tracemalloc

import numpy as np
import pytest

from orderlens.llm import bpe, chat, language_id, mixing, simhash, toxicity, warc


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_those_of_the_tokenizers_library(tokenizer_file):
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        vocab = bpe.Vocabulary(f.read())
    library = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(3)
    signs = "aàéñ  \n\t'sTt12½一漢🙂\xa0\u3000\r.,!$<|ßΩ\0\x85\x1c"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 50))) for _ in range(2000)]
    texts += ["", "<|endoftext|>", "x<|endoftext|><|endoftext|> y", "a" * 3000, "don't  stop\n\n now ", "unbelievable " * 30]
    ours = vocab.encode(texts)
    theirs = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in ours] == theirs
    assert [vocab.decode(x).decode() for x in ours] == [library.decode(ids, skip_special_tokens=False) for ids in theirs]


def test_fingerprint_bits_by_majority():
    import xxhash

    text = "One two\tTHREE four five\nsix two three four five"
    words = text.lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text.encode(), 4) == expected
    assert simhash.text_fingerprint(None, 4) == simhash.text_fingerprint(b" \n", 4) == 0
    assert simhash.text_fingerprint(b"Two words", 4) == xxhash.xxh64_intdigest(b"two words", 42)


def test_spanning_links_connect_like_all_links():
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (200, 3)).astype(np.uint64)).sum(axis=1, dtype=np.uint64)
    fps = np.unique(np.concatenate([centre, centre[rng.integers(0, 6, 200)] ^ flips]))

    def classes(pairs):
        label = {int(x): int(x) for x in fps}
        for _ in range(len(fps)):
            before = dict(label)
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
            if label == before:
                return label

    every = [(int(a), int(b)) for a, b in itertools.combinations(fps, 2) if (int(a) ^ int(b)).bit_count() <= 4]
    some = [(int(a), int(b)) for x, y in simhash.spanning_links(fps, 4) for a, b in zip(x, y)]
    assert len(some) < len(fps) and classes(some) == classes(every)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_block_permutation_hits_every_block_once(size):
    assert sorted(mixing.permuted(np.arange(size), size, 9)) == list(range(size))


def test_shares_are_capped_and_the_excess_goes_on():
    shares = mixing.share_out([100, 10, 1000], [3.0, 1.0, 2.0], 1110 * 1.5, 2)
    assert shares == [200.0, 20.0, 1445.0]


def test_chat_marks_inside_texts_come_back():
    # Made-up texts full of the formatter's own marks.
    for text in (r"\### Assistant: </turn> ok", "####", "\\", "</turn>\n### user: x</turn>\n", "", r"\\</turn>"):
        out, start = chat.render("a:b", text)
        assert [(chat.unescape(r), chat.unescape(t)) for r, t in chat._RENDERED.findall(out * 2)] == [("a:b", text)] * 2
        assert chat.unescape(out[start : -len(chat.END) - 1]) == text


def test_folding_deltas_edits_and_regenerations():
    event = lambda seq, kind, text=None, role=None: {"seq": seq, "kind": kind, "text": text, "role": role}
    # A made-up answer that is begun twice, delivered twice in part, and then edited.
    log = [event(0, "start", role="assistant"), event(1, "delta", "No"), event(2, "regenerate"), event(3, "delta", "Yes"), event(3, "delta", "Yes"), event(4, "delta", None), event(5, "delta", "!")]
    assert chat.fold(log) == ("assistant", "Yes!")
    assert chat.fold([*log, event(6, "edit", "Maybe")]) == ("assistant", "Maybe")


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    scores = rng.normal(size=(lengths.sum(), 3)) * 3
    path, at = language_id.viterbi(scores, lengths, 2.0), 0
    for n in lengths:
        own = scores[at : at + n]
        value = lambda p: sum(own[i, c] for i, c in enumerate(p)) - 2 * sum(a != b for a, b in zip(p, p[1:]))
        assert tuple(path[at : at + n]) == max(itertools.product(range(3), repeat=int(n)), key=value)
        at += n


def test_words_with_other_signs_keep_their_letters():
    assert language_id.letter_words("10 m² ½ CO₂-frei ² x_y") == ["m", "co", "frei", "x", "y"]
    model = language_id.LanguageModel(["en"], np.zeros((language_id.SLOTS, 1), dtype=np.float32), np.ones((len(language_id.SCRIPTS), 1), dtype=bool))
    found = language_id.judge(["m²", "²", None], language_id.WordScores(model))
    assert [(f["lang"], f["score"]) for f in found] == [("en", 1.0), ("und", 0.0), ("und", 0.0)]


def test_damaged_records_are_refused():
    import hashlib

    whole = warc.format_record(1, "http://a.example/", b"hello", hashlib.sha1(b"hello").hexdigest(), None)
    assert warc.parse_record(whole)[-1] == b"hello"
    # Deliberately corrupted copies of the record.
    for damaged in (whole[:-5], whole.replace(b"hello", b"hullo"), whole.replace(b"WARC/1.1", b"WARK/1.1"), whole.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_toxic_entries_do_not_begin_alike():
    assert toxicity._apart(["worth", "worthless", "wo", "clown", "worst"]) == ["worth", "clown", "worst"]


def test_remembered_words_take_little_memory():
    tracemalloc.start()
    try:
        for toxic in ("worthless", "clown"):
            compare = toxicity.distances((toxic,), ("the",))
            compare.saved = lambda word: 0.0
            for start in range(0, 600_000, 1000):
                compare.signs(" ".join(f"word{i}" for i in range(start, start + 1000)))
        assert tracemalloc.get_traced_memory()[0] < 60e6
    finally:
        tracemalloc.stop()
        toxicity.distances.cache_clear()
