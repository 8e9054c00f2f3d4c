"""Splitting texts into words, in SQL and in Arrow, and counting the words of a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import split_batches, select_aliased
from tablelearn.operators.lookup import LookupTable
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import stage_with_metrics

WORD = r"[^\x20\x09-\x0D]+"
# Counting merges more in larger chunks, and keeps no Python object per word.
COUNTING_CHUNK_BYTES = 8 << 20


def split_words(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, as bytes with A-Z in lower case, and the text of each."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = pieces.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pieces.value_parent_indices().filter(is_word).to_numpy(),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` of every lower-cased ``word`` and its ``count``, with its measured totals."""

    table: DataFrame
    size: int
    tokens: int
    table_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, text: str = "text") -> Vocabulary:
        """Count all words of all documents. A word is merged in each task before the shuffle."""
        partial = select_aliased(docs, text=text).mapInArrow(
            _count_words, "word binary, count bigint"
        )
        table, totals = stage_with_metrics(
            aggregate_by(partial, ["word"], count="sum(count)"),
            "vocabulary",
            size="count(1)",
            tokens="coalesce(sum(count), 0)",
            table_bytes="coalesce(sum(24L + length(word)), 0)",
        )
        return cls(table, **totals)

    def with_counts(self, words: DataFrame) -> DataFrame:
        """The rows whose ``word`` is known, with its ``count``. Hot words are salted."""
        return LookupTable(self.table, self.size, self.table_bytes).attach(
            words, ["word"], "inner"
        )

    def most_frequent(self, limit: int, condition: str) -> pa.Table:
        """Up to ``limit`` frequent words that meet a SQL ``condition``, the most frequent first.

        Frequent means one token in ``32 * limit`` at least, which also bounds what is sorted.
        """
        frequent = self.table.where(F.col("count") >= self.tokens / (32 * limit)).where(
            condition
        )
        return frequent.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, COUNTING_CHUNK_BYTES):
        words, _ = split_lowercase_words(chunk.column(0))
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
