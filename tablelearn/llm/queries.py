"""Queries that run each corpus operator with production settings on a full table in a data folder.

The tables are ``documents(doc_id, text, lang, source, n_chars)``, ``pages(page_id, url, html)``
and ``embeddings(vec_id, embedding, label)``. Every query returns one row per input row.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import (
    bpe,
    main_text,
    mixing,
    pivot_index,
    quality,
    simhash,
    substrings,
)
from tablelearn.llm.class_model import ClassModel
from tablelearn.llm.language_id import fit_language_filters
from tablelearn.llm.secret_scan import fit_default_scanner
from tablelearn.llm.tables import read_corpus_table
from tablelearn.llm.words import split_words

RANKS_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)


def load_production_ranks(tokenizer_folder: str | None = None) -> dict[bytes, int]:
    """Load the BPE vocabulary from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, folder))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def masked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's candidate count, detected secrets and masked text."""
    docs = _read_documents(spark, folder, "source")
    scanned_df = fit_default_scanner(docs).scan(docs)
    return scanned_df.selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "secrets",
        "masked_text",
    )


def quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main measures, whether it fails a base rule and whether it is kept."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = quality.evaluate_quality(
        _read_documents(spark, folder), report=measures
    )
    text = F.col("text")
    doc = quality.Document(
        text, split_words(text), known={name: F.col(name) for name in measures}
    )
    base_failed = reduce(or_, (rule(doc) for rule in quality.BASE_RULES.values()))
    return evaluated_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count at cosine >= 0.9, its group and whether it is canonical."""
    vectors = read_corpus_table(spark, folder, "embeddings", "vec_id", "embedding")
    groups = pivot_index.find_near_duplicate_vectors(vectors)
    return groups.withColumn("kept", F.expr("vec_id <=> component_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count words sampled per document, with cyclic source weights 1, 2, 3 and up to three epochs."""
    docs = _read_documents(spark, folder, "source")
    mix_plan = mixing.with_mix_plan(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = load_production_ranks(tokenizer_folder)
    return bpe.with_round_trip(_read_documents(spark, folder), ranks).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a digest of the remaining words."""
    deduplicated_df = substrings.remove_repeated_passages(
        _read_documents(spark, folder)
    )
    digest = F.sha2(F.array_join(split_words(F.col("kept_text")), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six of seven folds."""
    docs = _read_documents(spark, folder).withColumn("held_out", _is_in_fold(2, of=7))
    model = ClassModel.fit(docs.where("NOT held_out"))
    return model.score(docs, keep=["doc_id", "held_out"]).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    pages = read_corpus_table(spark, folder, "pages", "page_id", "url", "html")
    texts = main_text.with_main_text(pages).withColumn(
        "text", F.array_join("blocks", " ")
    )
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using filters trained on four of five folds."""
    docs = _read_documents(spark, folder, "lang").withColumn(
        "held_out", _is_in_fold(0, of=5)
    )
    filters = fit_language_filters(docs.where("NOT held_out"))
    return filters.identify(docs.drop("lang")).drop("text")


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return read_corpus_table(
        spark, folder, "documents", "doc_id", "text", *extra_columns
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC-32 of the id string. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
