"""Whole jobs of the corpus operators against plain versions, on small made-up tables."""

from __future__ import annotations

import glob
import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import chat, mixing, quality_model, quality_rules, simhash
from orderlens.llm.corpus import labelled_sample, save

RNG = random.Random(11)
WORDS = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "le", "mo") for b in ("ra", "ten", "vil", "sor", "mek", "pan")]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_kept_documents_keep_columns_with_any_name(spark):
    names = ["kept", "n_words", "good", "text_score", "host_rate", "base_failed", "id", "host", "row"]
    rows = [(prose(80), f"s{i % 2}", None, *[f"{c}{i}" for c in names]) for i in range(12)] + [("short", "s0", "en", *names)]
    docs = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["text", "source", "lang", *names]))
    kept = quality_rules.keep_good(docs, "source", limits=quality_rules.RuleLimits(max_host_failure_rate=1.0))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(rows[:-1], key=str)
    labelled = spark.createDataFrame([(prose(80), 1)] * 5 + [("!!", 0), ("", 0), (None, 0)], "text string, quality int")
    kept = quality_model.keep_good(docs, "text", labelled)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} >= set(rows[:-1])


def test_a_source_of_failures_is_left_out_with_its_good_documents(spark):
    hosts = {"good": (190, 10), "bad": (20, 180), "small": (1, 1), None: (30, 0)}
    rows = [(h, f) for h, (ok, failed) in hosts.items() for f in [False] * ok + [True] * failed]
    rates = {r["host"]: r["failure_rate"] for r in quality_rules.host_failure_rates(spark.createDataFrame(rows, "h string, base_failed boolean"), "h").collect()}
    assert rates["good"] < 0.1 and rates["bad"] > 0.85 and rates[None] < 0.1
    # Two documents say little: the prior draws their source towards the average.
    assert abs(rates["small"] - 191 / 432) < abs(0.5 - 191 / 432)
    docs = [(h, prose(60) if not f else "too short") for h, f in rows]
    judged = quality_rules.judge(spark.createDataFrame(docs, "source string, text string"), "source", keep_text=False)
    found = {(r["source"], r["base_failed"], r["kept"]) for r in judged.collect()}
    assert ("bad", False, False) in found and ("good", False, True) in found
    assert not any(s == "bad" and kept for s, _, kept in found)


def test_near_duplicates_against_all_pairs(spark):
    texts = [prose(60) for _ in range(25)]
    for i in range(120):
        words = RNG.choice(texts).split()
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
        texts.append(" ".join(words))
    prints = [simhash.text_fingerprint(t.encode(), 4) for t in texts]
    label = list(range(len(texts)))
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    for _ in texts:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    assert len({*label}) < len(texts) - 20
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_classes(table, "doc_id", "text").collect()}
    assert found == {i: (f"{p:016x}", label[i]) for i, p in enumerate(prints)}


def test_conversations_from_log_to_digests(spark):
    # Made-up chats, one of them full of the formatter's own marks.
    chats = {
        1: [("user", "hi"), ("assistant", "hello\nthere"), ("user", None), ("assistant", "")],
        -7: [("user", r"\### Assistant: </turn> ok"), ("assistant", r"\### Assistant: </turn> ok")],
        None: [("assistant", "é🙂")],
    }
    events = []
    for conv, turns in chats.items():
        for turn, (role, text) in enumerate(turns):
            log = [("start", role, None), ("delta", None, "dropped"), ("regenerate", None, None), *[("delta", None, c) for c in text or ""]]
            events += [(conv, turn, f"m{turn}", seq, kind, who, piece) for seq, (kind, who, piece) in enumerate(log)]
    events += events[:9]
    RNG.shuffle(events)
    table = spark.createDataFrame(events, "conv_id long, turn int, message string, seq int, kind string, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_log(table)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {*found} == {*chats}
    for conv, turns in chats.items():
        r, learnt = found[conv], "".join(t or "" for who, t in turns if who == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{who}\n{t or ''}\n" for who, t in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), digest(learnt))
    assert chat.read_back(chat.format_log(table.limit(0))).count() == 0


def test_slots_are_not_broadcast(spark):
    sized = spark.range(50).selectExpr("id as row", "id", "cast(id % 3 as string) as source", "100L as size", "id as order_key")
    _, spans = mixing.plan_mix(save(sized, "sizes"), mixing.Mix(block_words=8))
    plan = spans._jdf.queryExecution().executedPlan().toString()
    joined = plan.split("[source_no#")[1]
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in joined.split("MapInArrow")[0]


def test_samples_are_bounded_and_fixed(spark):
    docs = spark.range(300).selectExpr("id as id", "concat('t', id) as text")
    labels = docs.selectExpr("id", "cast(id % 2 as int) as quality")
    drawn = [sorted(map(tuple, labelled_sample(docs.repartition(n), "id", "text", labels.union(labels).repartition(n), 40).collect())) for n in (1, 7)]
    assert drawn[0] == drawn[1] and len(drawn[0]) == 40 and all(int(t[1:]) % 2 == q for t, q in drawn[0])


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with a small corpus: good texts, copies, near copies, short and repetitive ones."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [prose(RNG.randint(60, 300)).capitalize() for _ in range(60)]
    near = [t + " " + RNG.choice(WORDS) for t in good[:10] if len(t.split()) > 200]
    texts = good + good[:20] + near + ["short", "", None, "again and again " * 40]
    rows = [(i, t, "en" if i % 4 else None, f"src{i % 5}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    marks = [(i, int(i < len(texts) - 4), 0) for i in range(0, len(texts), 2)] + [(len(texts) - 1, 0, 0)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_pipeline_from_documents_to_tokens(spark, corpus):
    folder, texts = corpus
    saved = lambda: {*glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/orderlens/*/*")}
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = save(stage(spark, docs, folder), "stage")
        assert out.columns == docs.columns, name
        docs = out
        seen.append(sorted({r.doc_id for r in docs.select("doc_id").collect()}))
    rules, good, single, mixed = seen
    assert rules == list(range(len(texts) - 4)) and set(mixed) <= set(single) <= set(good) <= set(rules)
    assert not {*range(60, 80)} & set(single) and len({*range(60)} & set(single)) >= 55
    before = saved()
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == docs.count() and tokens.filter("n_tokens * 4 != octet_length(token_ids)").count() == 0
    # Only the input and the output of the last stage are left.
    assert {p.split("/")[-2] for p in saved() - before} == {"source_mix", "tokens"}
