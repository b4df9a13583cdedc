"""The corpus operators applied to whole tables: one function of (session, folder) for each question."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    bpe,
    byte_tokens,
    filter_audit,
    hamming_search,
    language_id,
    mixing,
    quality_model,
    quality_rules,
    simhash,
    toxicity,
    vector_codes,
    warc,
)
from orderlens.llm.corpus import labelled_sample, private, read_table, save
from orderlens.runtime import work_folder


def _in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for documents held out of learning: a fixed part, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 closest embeddings, by Hamming distance of their sign codes, to every hundredth one."""
    codes = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes.filter(F.col("id") % 100 == 0), codes, k=10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at their target weights takes."""
    return mixing.taken_words(read_table(spark, folder, "documents"), "doc_id", "source", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the class of near duplicates it belongs to."""
    return simhash.near_duplicate_classes(read_table(spark, folder, "documents"), "doc_id", "text", shingle=4, max_bits=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones once, and return what the archives hold."""
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    archives = work_folder(spark, "warc")
    warc.write_archives(warc.mark_revisits(pages), archives)
    return warc.read_archives(spark, archives).select(
        warc.page_id_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_id_of("refers_to").alias("refers_to")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold("doc_id", 4, 2)
    model = language_id.fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and the record of its source."""
    scored = quality_model.score_texts(read_table(spark, folder, "documents"), "text", quality_sample(spark, folder))
    scored = save(scored.select("doc_id", "source", "lang", "text_score"), "text_scores")
    return quality_model.weigh_sites(scored).select("doc_id", "source", "lang", "text_score", "host_rate", "path_rate", "quality_score", "good")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of a bounded sample of documents with a ``quality`` label."""
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "quality").filter("quality in (0, 1)")
    return labelled_sample(read_table(spark, folder, "documents"), "doc_id", "text", labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic").filter("toxic in (0, 1)")
    model = toxicity.fit_toxicity(labelled_sample(docs, "doc_id", "text", labels.filter(~_in_fold("id", 3, 1))))
    scored = toxicity.toxicity(docs.select("doc_id", "text"), "text", model)
    return scored.select("doc_id", _in_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in ``folder``, which defaults to that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return token counts and digests of both."""
    model = tokenizer_file()
    ids, text = private("ids", "text")
    coded = read_table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), model).alias(ids))
    both = coded.select("doc_id", bpe.token_count(F.col(ids)).alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), bpe.decode(F.col(ids), model).alias(text))
    return both.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col(text).cast("binary"), 256).alias("decoded_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it and its source pass the quality rules."""
    judged = quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text", "source"), "source", keep_text=False)
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "source", "host_failure_rate")


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the many-language ranks, decode it again, and return token counts and digests of both."""
    ranks = tokenizer_file(name="byte_bpe_multi_50k.tiktoken")
    (tokens,) = private("tokens")
    coded = read_table(spark, folder, "documents").select("doc_id", byte_tokens.encode(F.col("text"), ranks).alias(tokens))
    ids = F.col(tokens)["ids"]
    decoded = byte_tokens.decode(F.col(tokens), ranks)
    return coded.select("doc_id", bpe.token_count(ids).alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What length, repetition, capitals, symbols and copies remove from each language, in every order of these filters."""
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "quality", "toxic")
    return filter_audit.audit(read_table(spark, folder, "documents"), "doc_id", "text", "lang", labels)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a 16-byte code, with its error and that of all embeddings of its label."""
    coded, entries = vector_codes.compress(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return coded.select(
        F.col("id").alias("vec_id"), "code", "error", F.col("group_error").alias("label_error"), F.lit(vector_codes.digest(entries)).alias("codebooks_sha256")
    )
