"""Convert raw documents to training tokens: filter, deduplicate, mask, mix and encode.

    spark-submit corpus_pipeline.py <data folder> <new output folder>

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Intermediate results are checkpointed as Parquet in the shared scratch folder, so losing an
executor recomputes at most one stage. Every stage except the last preserves its input columns,
and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import bpe, mixing, quality, simhash
from tablelearn.llm.batches import PositionalTable, select_aliased
from tablelearn.llm.queries import SOURCE_WEIGHTS, load_production_ranks
from tablelearn.llm.secret_scan import fit_default_scanner
from tablelearn.llm.tables import read_corpus_table
from tablelearn.runtime.scratch import stage_table
from tablelearn.runtime.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. All rows are kept; clean rows are unchanged."""
    positional = PositionalTable(docs)
    text, source, n_chars = map(positional.name_of, ("text", "source", "n_chars"))
    scanned_df = fit_default_scanner(docs).scan(
        positional.table, text=text, path=source
    )
    length = F.when(F.size("secrets") > 0, F.length("masked_text")).otherwise(
        F.col(n_chars)
    )
    return positional.restore(
        scanned_df.withColumns({text: F.col("masked_text"), n_chars: length})
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, emitting each row zero to three times.

    Repeated rows keep their id. Rows with a null source are treated as a single source.
    """
    return mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHTS), max_epochs=3)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they round-trip. Null text is treated as empty."""
    text_df = select_aliased(
        docs, doc_id="doc_id", lang="lang", source="source", text="text"
    )
    return bpe.with_round_trip(text_df, load_production_ranks()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data folder ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES[:-1]:
        docs = stage_table(transform(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
