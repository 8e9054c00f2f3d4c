"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same slots,
with one bit per language in each slot, so a bitwise AND of a few slots tests an n-gram against
every language at once. The predicted language is the one that matches the most n-grams in the text,
after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import (
    as_strings,
    split_batches,
    select_aliased,
    with_computed_columns,
)
from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.runtime.scratch import stage_table

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Odd multipliers: the rolling hash base, and one per Bloom hash function to map a hash to a slot.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_BLOOM_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, which are sorted by training data size, largest first.

    ``masks[k, slot]`` holds the bits for languages ``8k`` to ``8k + 7``.
    """

    languages: list[str]
    orders: Sequence[int]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the fraction of n-grams matching the predicted language.

        Uses the full text and no other column, without a shuffle. Ties are broken by training data
        size (largest first), then by name. Texts that are null or contain no letters get ``und``
        with score 0, as do all texts if the model has no languages. Duplicate rows get the same
        prediction, and empty input returns an empty result.
        """
        return with_computed_columns(
            docs, [text_col], "lang_pred string, score double", self._decide, 1 << 20
        )

    def _decide(self, texts: pa.Array) -> list:
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        hits, ngram_counts = self._popcounts(as_strings(texts))
        fp_rates = self.false_positive_rates
        excess_hit_rates = np.maximum(
            hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates, 0
        )
        scores = excess_hit_rates / np.maximum(1 - fp_rates, 1e-9)
        lang_indices = np.where(
            ngram_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            scores.max(axis=1),
        ]

    def _popcounts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter hit counts per text and language, and the n-gram count per text."""
        slot_bits = self.masks.shape[1].bit_length() - 1
        byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
        hits = np.zeros((len(self.masks), len(texts), 8))
        ngram_counts = np.zeros(len(texts))
        for hashes, text_indices in _hash_ngrams(texts, self.orders):
            slots = _compute_bloom_slots(hashes, slot_bits)
            ngram_counts += np.bincount(text_indices, minlength=len(texts))
            for counts, masks in zip(hits, self.masks, strict=True):
                match_bits = np.bitwise_and.reduce([masks[probe] for probe in slots])
                histogram = np.bincount(
                    text_indices * 256 + match_bits, minlength=len(texts) * 256
                )
                counts += histogram.reshape(-1, 256) @ byte_to_bits
        return np.hstack(list(hits))[:, : len(self.languages)], ngram_counts


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (3, 5),
    min_frequency: float = 1e-6,
    min_ratio: float = 0.25,
    slot_bits: int = 22,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageFilters:
    """Count the n-grams in all labelled texts and build a Bloom filter for each language.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_frequency``, and at least ``min_ratio`` times its highest frequency in any language. This
    excludes foreign quotations and limits each filter to ``1 / min_frequency`` entries regardless
    of corpus size. Rows with a null label or no letters are ignored. Each filter uses
    ``2 ** slot_bits`` bits, and at most ``MAX_LANGUAGES`` languages are supported.
    """
    if min(orders) not in (2, 3):
        raise ValueError("the shortest n-grams must have 2 or 3 characters")
    labelled = select_aliased(docs, lang=label_col, text=text_col).selectExpr(
        "string(lang) AS lang", "text"
    )
    partial_counts = labelled.dropna().mapInArrow(
        lambda batches: _count_ngrams(batches, orders),
        "lang string, gram bigint, count bigint",
    )
    counts = stage_table(
        aggregate_by(partial_counts, ["lang", "gram"], count="sum(count)"), "n-grams"
    )
    totals_df = aggregate_by(counts, ["lang"], total="sum(count)").orderBy(
        F.desc("total"), "lang"
    )
    totals = totals_df.take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")

    broadcast_totals = F.broadcast(
        create_local_df(docs.sparkSession, totals, "lang string, total bigint")
    )
    frequencies = counts.join(broadcast_totals, "lang").selectExpr(
        "lang", "gram", "count / total AS share"
    )
    filters = (
        frequencies.where(F.col("share") >= min_frequency)
        .selectExpr("*", "max(share) OVER (PARTITION BY gram) AS highest")
        .where(F.col("share") >= min_ratio * F.col("highest"))
        .select("lang", "gram")
        .groupBy("lang")
        .applyInArrow(
            lambda ngrams: _build_bloom_filter(ngrams, slot_bits),
            "lang string, bits binary",
        )
    )

    languages = [row.lang for row in totals]
    masks = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, packed in filters.collect():
        lang_index = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[lang_index // 8] |= bits << lang_index % 8
        fp_rates[lang_index] = bits.mean() ** len(_BLOOM_HASH_MULTIPLIERS)
    return LanguageFilters(languages, tuple(orders), masks, fp_rates)


def _hash_ngrams(
    texts: Sequence[str], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the n-gram hashes and the index of the text each came from.

    Texts are lowercased and padded with spaces, and each run of non-letters collapses to one space.
    """
    padded = [f" {text.lower()} " for text in texts]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letter_lookup = np.zeros(code_points.max() + 1, bool)
    letter_lookup[code_points] = True
    distinct_codes = np.flatnonzero(letter_lookup)
    letter_lookup[distinct_codes] = [chr(code).isalpha() for code in distinct_codes]
    is_letter = letter_lookup[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[lengths.cumsum() - lengths] = True
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[keep_mask]
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]

    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = hashes[:-1]
        hashes += code_points[order - 1 :]
        hashes *= _ROLLING_HASH_BASE
        if order in orders:
            is_within_text = text_indices[: len(hashes)] == text_indices[order - 1 :]
            yield hashes[is_within_text], text_indices[order - 1 :][is_within_text]


def _compute_bloom_slots(hashes: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    return [
        (hashes * multiplier >> 64 - slot_bits).view(np.int64)
        for multiplier in _BLOOM_HASH_MULTIPLIERS
    ]


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        for language in chunk["lang"].unique():
            texts = as_strings(chunk["text"].filter(pc.equal(chunk["lang"], language)))
            for hashes, _ in _hash_ngrams(texts, orders):
                ngrams, counts = pc.value_counts(hashes.view(np.int64)).flatten()
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "count": counts})


def _build_bloom_filter(ngrams: pa.Table, slot_bits: int) -> pa.Table:
    """Build the Bloom filter for one language from its characteristic n-grams."""
    bits = np.zeros(1 << slot_bits, bool)
    for slots in _compute_bloom_slots(
        ngrams["gram"].to_numpy().view(np.uint64), slot_bits
    ):
        bits[slots] = True
    return pa.table({"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})
