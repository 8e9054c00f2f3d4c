"""A Brown class-based bigram language model, with classes found by exchange clustering.

    P(word | previous word) = P(class | previous class) * P(word | class)

A text is tokenized into words, with A-Z lowercased, followed by one end-of-text token. Every
training word keeps its own count. Clustering operates on *units*: each word that meets a minimum
count is its own unit, with no cap on their number. Rarer words have too little context to cluster
individually and are grouped into units by suffix hash. As a result, every bigram contributes and
every word has a class, including out-of-vocabulary words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import (
    PositionalTable,
    select_aliased,
    with_computed_columns,
)
from tablelearn.llm.exchange import END, fit_exchange_clustering
from tablelearn.llm.packing import pack_arrays, unpack_arrays
from tablelearn.llm.words import COUNTING_CHUNK_BYTES, Vocabulary, split_lowercase_words
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.running import with_running_totals
from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.runtime.scratch import stage_table, stage_with_metrics
from tablelearn.runtime.session import bind_to_session, create_isolated_session

_SUFFIX_BYTES = 3
_SUFFIX_UNITS = 1024
# Unit id layout: the end-of-text token, then suffix buckets, then words.
_FIRST_WORD_UNIT = 1 + _SUFFIX_UNITS
_MAX_BROADCAST_WORD_BYTES = 64
# Keep row groups small: label sequences are long, and a reader buffers up to a full row group.
_SEQUENCE_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}
# An executor holds several off-heap copies of each Arrow batch, in the JVM and in Python.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20)}
_SCORE_COLUMNS = ["n_tokens", "n_known", "unigram_score", "score", "perplexity"]


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``words`` and their ``counts``. The first ``clustered`` have their own unit ids."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and count, defaulting to its suffix unit and 0."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        is_rare = indices >= self.clustered
        units = indices + _FIRST_WORD_UNIT
        units[is_rare] = _assign_suffix_units(words.filter(is_rare))
        return units, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class ClassModel:
    """A fitted class bigram model. Both factors use add-one (Laplace) smoothing.

    ``words`` holds the count and class of every training word. ``classes`` maps each lexicon unit
    to its class, and ``transitions`` holds log10 P(class | previous class). ``class_totals`` are
    the denominators of P(word | class); each reserves probability mass for one unseen word.
    """

    vocabulary: Vocabulary
    words: LookupTable
    documents: int
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classes: int = 64,
        min_count: int = 5,
        shipped_words: int = 1 << 18,
        max_sweeps: int = 6,
        text: str = "text",
    ) -> ClassModel:
        """Fit on all tokens of all rows, treating null text as a single end-of-text token.

        Words with at least ``min_count`` occurrences are clustered by their own contexts. Counts
        and classes for up to ``shipped_words`` words are sent to every task; the rest are looked
        up with a join, which gives the same scores. On empty input, all classes are equally likely.
        """
        spark = docs.sparkSession
        texts = _use_small_batches(select_aliased(docs, text=text))
        vocabulary = Vocabulary.of(texts)
        frequent_words = vocabulary.most_frequent(
            shipped_words, f"length(word) <= {_MAX_BROADCAST_WORD_BYTES}"
        )
        counts = frequent_words["count"].to_numpy()
        lexicon = Lexicon(
            frequent_words["word"].combine_chunks(),
            counts,
            int(sum(counts >= min_count)),
        )
        lexicon_units = np.arange(_FIRST_WORD_UNIT + lexicon.clustered, dtype=np.int32)

        word_units = _assign_word_units(
            vocabulary.table.where(F.col("count") >= min_count)
        )
        rare_words = vocabulary.table.where(F.col("count") < min_count)
        suffix_units = with_computed_columns(
            rare_words,
            ["word"],
            "unit int",
            lambda chunk: [_assign_suffix_units(chunk)],
        )
        words_with_units = word_units.table.union(
            stage_table(suffix_units, "ending-units")
        )
        end_counts = create_local_df(
            spark, [(END, texts.count())], "unit int, count bigint"
        )
        num_units = _FIRST_WORD_UNIT + word_units.rows
        sequences = _with_label_sequences(
            texts,
            lexicon,
            lexicon_units,
            word_units.select("word", "count", "unit AS label"),
        )
        assignments, bigram_counts = fit_exchange_clustering(
            sequences.select("path", "found"),
            lambda chunk: _resolve_token_labels(*chunk.columns, np.dtype(np.int32))[0],
            words_with_units.select("unit", "count").union(end_counts),
            num_units,
            _FIRST_WORD_UNIT,
            classes,
            max_sweeps,
        )

        words_with_classes = LookupTable(assignments, num_units, 16 * num_units).attach(
            words_with_units, ["unit"]
        )
        word_classes_df = bind_to_session(
            spark, stage_table(words_with_classes.drop("unit"), "word-classes")
        )
        vocabulary = replace(vocabulary, table=bind_to_session(spark, vocabulary.table))
        word_lookup = LookupTable(
            word_classes_df,
            vocabulary.size,
            vocabulary.table_bytes + 8 * vocabulary.size,
        )
        lexicon_classes = (
            assignments.where(F.col("unit") < len(lexicon_units))
            .toArrow()
            .sort_by("unit")
        )
        class_sizes = word_classes_df.groupBy("word_class").count().toArrow()
        words_per_class = np.bincount(
            class_sizes["word_class"].to_numpy(),
            class_sizes["count"].to_numpy(),
            len(bigram_counts),
        )
        tokens_per_class = bigram_counts.sum(axis=1)
        class_totals = tokens_per_class + words_per_class + 1
        transitions = np.log10(
            (bigram_counts + 1) / (tokens_per_class[:, None] + len(bigram_counts))
        )
        labels = (
            lexicon_classes["word_class"].to_numpy().astype(np.min_scalar_type(classes))
        )
        return cls(
            vocabulary,
            word_lookup,
            int(tokens_per_class[END]),
            lexicon,
            labels,
            transitions,
            class_totals,
        )

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return self.vocabulary.tokens + self.documents

    def word_classes(self) -> DataFrame:
        """Return every training ``word`` with its ``count`` and ``word_class``."""
        return self.words.table.withColumn("word", F.col("word").cast("string"))

    def score(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Return the ``keep`` columns and document-level scores for every row.

        The scores are ``n_tokens``, ``n_known`` (seen in training), the log10 probabilities
        ``score`` and ``unigram_score`` (an add-one baseline), and per-token ``perplexity``. Null
        text is scored as empty text. No key is required, so rows with null or duplicate ids are
        scored like any other. Empty input gives an empty result.
        """
        passthrough = PositionalTable(
            select_aliased(docs, **{name: name for name in keep})
        )
        texts = select_aliased(
            docs, **{passthrough.name_of(name): name for name in keep}, text=text
        )
        word_lookup = self.words.select("word", "count", "word_class AS label")
        dtype = self.classes.dtype
        transition_scores = self.transitions - np.log10(self.class_totals)

        def compute_class_terms(packed_labels: pa.Array, overrides: pa.Array) -> list:
            labels, lengths = _resolve_token_labels(packed_labels, overrides, dtype)
            sequence = np.append(END, labels)
            starts = lengths.cumsum() - lengths
            return [
                lengths,
                np.add.reduceat(transition_scores[sequence[:-1], sequence[1:]], starts),
            ]

        sequences = _with_label_sequences(
            _use_small_batches(texts), self.lexicon, self.classes, word_lookup
        )
        sequences = bind_to_session(docs.sparkSession, sequences)
        output_schema = "n_tokens bigint, class_terms double"
        terms_df = with_computed_columns(
            sequences, ["path", "found"], output_schema, compute_class_terms
        )
        vocab_size = self.vocabulary.size + bool(self.documents)
        log_total = math.log10(self.train_tokens + vocab_size + 1)
        log_counts = F.col("log_counts") + math.log10(self.documents + 1)
        score = log_counts + F.col("class_terms")
        scored_df = terms_df.withColumns(
            {
                "n_known": F.col("n_known") + int(self.documents > 0),
                "unigram_score": log_counts - F.col("n_tokens") * log_total,
                "score": score,
                "perplexity": F.pow(10.0, -score / F.col("n_tokens")),
            }
        )
        return passthrough.restore(scored_df, _SCORE_COLUMNS)


def _use_small_batches(texts: DataFrame) -> DataFrame:
    return bind_to_session(
        create_isolated_session(texts.sparkSession, _SMALL_BATCH_CONF), texts
    )


def _with_label_sequences(
    texts: DataFrame, lexicon: Lexicon, labels: np.ndarray, word_lookup: LookupTable
) -> DataFrame:
    """Replace ``text`` with ``path``, the packed token labels, and add known-word statistics.

    ``labels`` maps each lexicon unit to a label. Words outside the lexicon are joined to
    ``word_lookup(word, count, label)`` and fall back to their suffix label if unmatched. Matches
    are returned in ``found`` and applied by :func:`_resolve_token_labels` in the step that reads
    the sequences, because a separate step would need a second Python worker in every task.
    """

    def look_up_labels(chunk: pa.Array) -> list:
        tokens, doc_indices = split_lowercase_words(chunk)
        units, counts = lexicon.look_up(tokens)
        lengths = np.bincount(doc_indices, minlength=len(chunk))
        starts = lengths.cumsum() - lengths
        is_rare = counts == 0
        rare_counts = np.bincount(doc_indices[is_rare], minlength=len(chunk))
        offsets = np.append(0, rare_counts.cumsum())
        rare_positions = (
            np.flatnonzero(is_rare) - starts[doc_indices[is_rare]]
        ).astype(np.int32)
        sequence = np.insert(labels[units], starts + lengths, labels[END])
        return [
            pack_arrays(sequence, np.append(0, (lengths + 1).cumsum())),
            lengths - rare_counts,
            np.bincount(doc_indices, np.log10(counts + 1), len(chunk)),
            pa.ListArray.from_arrays(offsets, tokens.filter(is_rare)),
            pa.ListArray.from_arrays(offsets, rare_positions),
        ]

    output_schema = "path binary, n_known bigint, log_counts double, word array<binary>, place array<int>"
    labeled_df = with_computed_columns(
        texts, ["text"], output_schema, look_up_labels, COUNTING_CHUNK_BYTES
    ).drop("text")
    staged_df = stage_table(
        labeled_df.withColumn("row", F.monotonically_increasing_id()),
        "paths",
        _SEQUENCE_WRITE_OPTIONS,
    )

    # A word that was rare in training can still be a hot key among the scored texts.
    rare_words = staged_df.selectExpr("row", "inline(arrays_zip(word, place))")
    # The join spreads a text's words across partitions, so map-side aggregation would not help.
    rare_stats = aggregate_by(
        word_lookup.attach(rare_words, ["word"], "inner").repartition("row"),
        ["row"],
        rare_known="count(1)",
        rare_logs="sum(log10(count + 1))",
        found="collect_list(shiftleft(bigint(place), 32) + label)",
    )
    return staged_df.join(rare_stats.hint("merge"), "row", "left").selectExpr(
        *texts.drop("text").columns,
        "n_known + coalesce(rare_known, 0) AS n_known",
        "log_counts + coalesce(rare_logs, 0) AS log_counts",
        *("path", "found"),
    )


def _resolve_token_labels(
    packed_labels: pa.Array, overrides: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return final labels and per-row token counts from :func:`_with_label_sequences` output."""
    lengths = pc.binary_length(packed_labels).to_numpy() // dtype.itemsize
    labels = unpack_arrays(packed_labels, dtype).copy()
    flat_overrides = overrides.flatten().to_numpy()
    starts = np.repeat(
        lengths.cumsum() - lengths, overrides.value_lengths().fill_null(0)
    )
    labels[starts + (flat_overrides >> 32)] = flat_overrides & 0xFFFFFFFF
    return labels, lengths


def _assign_word_units(words: DataFrame) -> LookupTable:
    """Assign each word a ``unit`` id, ordered so that the leading ids match the lexicon's."""
    keyed_df = words.selectExpr(
        "*",
        f"length(word) > {_MAX_BROADCAST_WORD_BYTES} AS is_long",
        "-count AS rarity",
    )
    ranked_df = with_running_totals(
        keyed_df, [], ["is_long", "rarity", "word"], place="1"
    )
    staged_df, metrics = stage_with_metrics(
        ranked_df.selectExpr(
            "word", "count", f"int(running_place + {_FIRST_WORD_UNIT - 1}) AS unit"
        ),
        "word-units",
        rows="count(1)",
        size="coalesce(sum(32L + length(word)), 0)",
    )
    return LookupTable(staged_df, **metrics)


def _assign_suffix_units(words: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(words, -_SUFFIX_BYTES, 1 << 31).dictionary_encode()
    hashes = np.fromiter(map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64)
    return 1 + hashes[suffixes.indices.to_numpy()] % _SUFFIX_UNITS
