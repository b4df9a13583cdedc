"""The corpus operators on small tables with nulls, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import hamming_search, language_id, mixing, quality_model, quality_rules, simhash, toxicity, warc
from orderlens.runtime import work_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: plain, repetitive, symbols, empty, blank, missing, and a repeated row.
TEXTS = ["a b c d a b c x", "same line\nsame line\n\nsame line", "#1 $2 | é🙂", "", " \n\t", None, "one two three " * 40, " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(300))]
SCHEMA = "doc_id long, text string, source string, lang string, kept string, row int, fp string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, None if i == 2 else f"s{i % 2}", "en", "old", i, "x", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


@pytest.mark.parametrize("bits", [20, 60])
def test_rule_measures(docs, monkeypatch, bits):
    monkeypatch.setattr(quality_rules, "POSITION_BITS", bits)
    for r in quality_rules.measure(docs).select("text", *quality_rules.MEASURES).collect():
        assert tuple(r)[1:] == measures(r["text"])


def test_rules_keep_columns_and_good_rows(docs):
    kept = quality_rules.keep_good(docs, "source", limits=quality_rules.RuleLimits(max_host_failure_rate=1.0))
    assert kept.columns == docs.columns and sorted(r.row for r in kept.collect()) == [7, 7, 8]
    assert quality_rules.keep_good(docs.limit(0), "source").count() == 0


def test_near_duplicate_classes_and_survivors(docs):
    rows = simhash.near_duplicate_classes(docs, "doc_id", "text").collect()
    assert len(rows) == docs.count()
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {3}
    left = simhash.keep_one_of_each(docs, "doc_id", "text")
    assert left.columns == docs.columns and sorted(r.row for r in left.collect()) == [0, 1, 2, 3, 6, 7]
    assert simhash.near_duplicate_classes(docs.limit(0), "doc_id", "text").count() == 0


def test_crowded_buckets_give_the_same_links(spark):
    from orderlens.llm.components import connected_components

    rng = np.random.default_rng(1)
    fps = {int(b) ^ int(f) for b in (0, 1 << 40) for f in rng.integers(0, 1 << 9, 150)}
    distinct = spark.createDataFrame([(x,) for x in fps], "fp long")
    whole = connected_components(simhash.fingerprint_links(distinct, 4))
    parts = connected_components(simhash.fingerprint_links(distinct, 4, part=16))
    assert sorted(whole.collect()) == sorted(parts.collect())


def test_mix_meets_targets_and_limits(docs):
    rows = mixing.taken_words(docs, "doc_id", "source", "text", mixing.Mix(block_words=8)).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert len(taken) == 3 and all(abs(n - target) <= 16 for (_, target), n in taken.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.taken_words(docs, "doc_id", "source", "text", mixing.Mix(block_words=8)).collect()))
    texts = mixing.mixed_texts(docs, "doc_id", "source", "text", mixing.Mix(block_words=8))
    assert texts.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in texts.collect()) == sum(r.taken for r in rows)
    assert mixing.taken_words(docs.limit(0), "doc_id", "source", "text").count() == 0


def test_small_sources_reach_their_targets_over_many_shards(spark):
    sources = [(0, "a", 10, 20.0), (1, "b", 50, 100.0), (2, "c", 500, 1000.0), (3, "d", 40_000, 60_000.0), (4, "e", 90, 30.0)]
    targets = spark.createDataFrame(sources, "source_no int, source string, source_size long, target double")
    rows = mixing.draw_slots(targets, mixing.Mix(block_words=10, shard_slots=16)).collect()
    assert Counter(r.source_no for r in rows) == {n: target / 10 for n, _, _, target in sources}
    assert sorted(Counter(r.shard for r in rows).values())[1:] == [16] * 382
    assert max(Counter((r.source_no, r.block) for r in rows).values()) == 2


def test_blocks_hold_the_words_of_their_source_in_order(spark):
    texts = [(i, f"s{i % 2}", " ".join(f"{i}.{k}" for k in range(5))) for i in range(12)]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string")
    rows = mixing.mixed_blocks(docs, "doc_id", "source", "text", mixing.Mix(block_words=8, shard_slots=5)).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(i // 5, i % 5) for i in range(12)]
    for r in rows:
        words = [tuple(map(int, w.split("."))) for w in r.text.split()]
        assert len(words) in (8, 6) and all(f"s{i % 2}" == r.source for i, _ in words)
        assert all((b == (a[0], a[1] + 1)) if a[1] < 4 else b[1] == 0 for a, b in zip(words, words[1:]))


def test_nearest_codes_against_all_distances(spark):
    rng = np.random.default_rng(2)
    codes = [int(x) for x in rng.integers(-(1 << 62), 1 << 62, 300)]
    codes += codes[:1] * 20 + [codes[1] ^ 5]
    rows = [(i, c) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, rows[3], (None, 5), (999, None)], "id long, code long")
    got = hamming_search.nearest_codes(table.filter("id % 100 = 0"), table, k=5).orderBy("query_id", "rank").collect()
    for q in (0, 100, 200, 300):
        best = sorted(((codes[q] ^ c) & (2**64 - 1), i) for i, c in rows)
        best = sorted((x.bit_count(), i) for x, i in best)[:5]
        assert [(r.distance, r.id) for r in got if r.query_id == q] == best


def test_archives_store_equal_pages_once(spark):
    big = b"<p>" + b"page " * 300
    pages = spark.createDataFrame([(1, "u", big), (2, "u", big), (3, None, None), (4, "u", b"x"), (5, "u", b"x"), (6, "a\r\nb", big)], "id long, uri string, payload binary")
    folder = work_folder(spark, "warc_test")
    warc.write_archives(warc.mark_revisits(pages), folder)
    rows = {r.page: r for r in warc.read_archives(spark, folder).withColumn("page", warc.page_id_of("record_id")).withColumn("to", warc.page_id_of("refers_to")).collect()}
    assert {k: (r.record_type, r.to, r.payload_bytes) for k, r in rows.items()} == {
        1: ("revisit", 6, len(big)), 2: ("revisit", 6, len(big)), 3: ("response", None, 0), 4: ("response", None, 1), 5: ("response", None, 1), 6: ("response", None, len(big))
    }
    assert bytes(rows[6].payload) == big


def test_models_hold_on_unseen_documents(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = docs.filter(unseen).select("lang", language_id.identify(F.col("text"), language_id.fit_languages(docs.filter(~unseen))).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) > 0.97

    marks = spark.read.parquet(f"{small_folder}/labels.parquet").select(F.col("doc_id").alias("id"), "quality", "toxic")
    labelled = docs.withColumn("id", F.col("doc_id")).join(marks, "id")
    known = labelled.filter(~unseen).select("id", "text", "quality", "toxic")
    good = quality_model.classify(labelled.filter(unseen), "text", known).collect()
    assert np.mean([r.good == bool(r.quality) for r in good]) > 0.95
    scored = toxicity.toxicity(labelled.filter(unseen), "text", toxicity.fit_toxicity(known)).select("toxic", "score").collect()
    high, low = ([r.score for r in scored if r.toxic == t] for t in (1, 0))
    assert np.mean([a > b for a in high for b in low]) > 0.75


def test_a_rare_language_keeps_its_script(spark):
    # Made-up texts: about one in 700 of the words in Latin script is Finnish.
    rows = [("the weather in the north was cold and the people stayed at home", "en")] * 400 + [("ja sää oli kylmä kun ihmiset pysyivät kotona", "fi")] + [("погода была холодной", "ru")] * 9
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = language_id.judge(["ihmiset pysyivät kotona", "the people stayed", "холодной погода"], language_id.WordScores(model))
    assert [f["lang"] for f in found] == ["fi", "en", "ru"]


def test_odd_texts_have_a_language_and_scores(spark, docs):
    model = language_id.fit_languages(docs)
    rows = {r.row: r.f for r in docs.select("row", language_id.identify(F.col("text"), model).alias("f")).collect()}
    assert rows[3].lang == rows[4].lang == rows[5].lang == "und" and rows[0].lang == "en"
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.f.lang for r in docs.select(language_id.identify(F.col("text"), nothing).alias("f")).collect()} == {"und"}
    plain = toxicity.fit_toxicity(docs.select(F.col("doc_id").alias("id"), "text", F.lit(0).alias("toxic")))
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity(docs, "text", plain).collect())


def test_toxicity_knows_unseen_forms_of_toxic_words(spark):
    # Words made up for the test: "zorblig" marks toxic texts, always with another ending.
    usual = [f"mild{a}en calm{b}er words" for a in "abcdefgh" for b in "stuvwxyz"]
    rows = [(f"{text} zorblig{text[4]}{text[12]} zorblig{text[12]}{text[4]}" if i % 2 else text, i % 2) for i, text in enumerate(usual)]
    # Copies of one toxic text don't make its other words toxic.
    rows += [("kopra limsu tervo wandi zorbligaa", 1)] * 40
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    assert toxicity.telling_beginnings(labelled) == ["zorblig"]
    model = toxicity.fit_toxicity(labelled)
    texts = ["calmser zorbligxqw mildaen zorbligqq words", "calmser mildaen words", "", None]
    scored = toxicity.toxicity(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string"), "text", model)
    assert [r.predicted for r in scored.orderBy("id").collect()] == [1, 0, 0, 0]
