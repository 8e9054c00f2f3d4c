"""Credential detection and masking, with a random forest to filter out false positives.

A high-recall regex generates candidates, most of which are hashes, ids or placeholders. A forest
trained on labelled findings classifies each one by its length, character transitions, corpus
dictionary coverage, document path and surrounding words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.draws import uniform
from tablelearn.llm.batches import as_strings, with_computed_columns
from tablelearn.llm.forest import Forest, fit_forest
from tablelearn.llm.secret_candidates import (
    MAX_WORD,
    MIN_WORD,
    FeatureExtractor,
    Finding,
    find_candidates,
)
from tablelearn.llm.starter_findings import CODE_WORDS, generate_synthetic_findings
from tablelearn.llm.words import Vocabulary
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import pin_measuring

MASK = "[REDACTED]"

# Smoothing pseudo-count: shrinks each cue weight towards zero by adding this many average findings.
_CUE_PRIOR = 40
_OUTPUT_SCHEMA = (
    "n_candidates bigint, secrets array<struct<start: int, stop: int, probability: double>>, "
    "masked_text string"
)


def build_corpus_dictionary(
    docs: DataFrame, size: int = 50_000, text: str = "text"
) -> list[str]:
    """Return the ``size`` most frequent short, lowercase ASCII words across all documents."""
    word_filter = f"string(word) RLIKE '^[a-z]{{{MIN_WORD},{MAX_WORD}}}$'"
    return as_strings(
        Vocabulary.of(docs, text).most_frequent(size, word_filter)["word"]
    )


@dataclass(frozen=True)
class SecretScanner:
    """A fitted scanner. Its size depends on the dictionary and the forest, not on the corpus."""

    describer: FeatureExtractor
    forest: Forest

    def scan(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        text: str = "text",
        path: str = "source",
    ) -> DataFrame:
        """Add ``n_candidates``, ``secrets`` (spans in code points) and ``masked_text``.

        A candidate is a secret if its value scores at least ``threshold`` anywhere in the document.
        Full texts are scanned row by row without a shuffle, and only secrets are modified.
        Null text has no candidates and stays null, and a null path is treated as empty. Duplicate
        rows get the same result, and empty input returns an empty result.
        """

        def scan_batch(texts: pa.Array, paths: pa.Array) -> list:
            strings = as_strings(texts)
            candidates = [
                list(matches)
                for matches in map(find_candidates, strings, as_strings(paths))
            ]
            scores = self._probabilities(
                finding for matches in candidates for _, finding in matches
            )
            secrets = [
                _filter_by_threshold(
                    matches, [next(scores) for _ in matches], threshold
                )
                for matches in candidates
            ]
            masked = pa.array(map(_mask_secrets, strings, secrets), pa.string())
            return [
                map(len, candidates),
                secrets,
                pc.if_else(texts.is_valid(), masked, None),
            ]

        return with_computed_columns(
            docs, [text, path], _OUTPUT_SCHEMA, scan_batch, 1 << 20
        )

    def _probabilities(self, findings: Iterable[Finding]) -> Iterator[float]:
        for rows in batched(map(self.describer.features, findings), 4096):
            yield from self.forest.probabilities(np.array(rows)).tolist()


def fit_default_scanner(docs: DataFrame, text: str = "text") -> SecretScanner:
    """Fit a scanner on synthetic findings, using a dictionary built from ``docs``."""
    dictionary = build_corpus_dictionary(docs, text=text)
    return fit_scanner(
        generate_synthetic_findings(docs.sparkSession, dictionary),
        [*dictionary, *CODE_WORDS],
    )


def fit_scanner(
    findings: DataFrame,
    dictionary: Iterable[str],
    max_findings: int = 50_000,
    trees: int = 24,
    depth: int = 10,
    seed: int = 0,
) -> SecretScanner:
    """Fit a scanner on up to ``max_findings`` rows of ``(path, before, value, after, is_secret)``.

    Rows without a value or label are ignored, and other nulls are treated as empty. Both classes
    must be present. The result depends on the seed and the data, not on row order or partitioning.
    """
    valid_df = findings.where("value != '' AND is_secret IS NOT NULL").selectExpr(
        *Finding._fields,
        "is_secret AS label",
        f"{uniform('findings', seed, *Finding._fields, 'is_secret')} AS draw",
    )
    presampled_df = valid_df.where(F.col("draw") * valid_df.count() <= 2 * max_findings)
    sample, metrics = pin_measuring(
        presampled_df.orderBy("draw").limit(max_findings).coalesce(1),
        share="avg(int(label))",
    )
    if metrics["share"] in (None, 0, 1):
        raise ValueError("the findings must include both secrets and false positives")
    extractor = FeatureExtractor(
        frozenset(dictionary), _compute_cue_weights(sample, metrics["share"])
    )
    examples = with_computed_columns(
        sample,
        Finding._fields,
        "features array<double>",
        lambda *fields: [
            [extractor.features(finding) for finding in _iter_findings(fields)]
        ],
    )
    return SecretScanner(extractor, fit_forest(examples, trees, depth, seed))


def _compute_cue_weights(sample: DataFrame, base_rate: float) -> dict[str, float]:
    """Compute each cue's log lift: the log of its smoothed secret rate over ``base_rate``."""
    cues = with_computed_columns(
        sample,
        Finding._fields,
        "cues array<string>",
        lambda *fields: [
            [sorted({*chain(*finding.cues())}) for finding in _iter_findings(fields)]
        ],
    ).selectExpr("label", "explode(cues) AS cue")
    cue_counts = aggregate_by(
        cues, ["cue"], secrets="count_if(label)", seen="count(1)"
    ).where("seen > 4")
    return {
        cue: math.log((n_secrets / base_rate + _CUE_PRIOR) / (n_findings + _CUE_PRIOR))
        for cue, n_secrets, n_findings in cue_counts.collect()
    }


def _iter_findings(fields: Sequence[pa.Array]) -> Iterator[Finding]:
    return map(Finding, *map(as_strings, fields))


def _filter_by_threshold(
    candidates: Sequence[tuple[int, Finding]], scores: Sequence[float], threshold: float
) -> list[tuple[int, int, float]]:
    max_scores: dict[str, float] = {}
    for (_, finding), score in zip(candidates, scores, strict=True):
        max_scores[finding.value] = max(score, max_scores.get(finding.value, 0.0))
    return [
        (start, start + len(finding.value), max_scores[finding.value])
        for start, finding in candidates
        if max_scores[finding.value] >= threshold
    ]


def _mask_secrets(text: str, secrets: Sequence[tuple[int, int, float]]) -> str:
    boundaries = [
        0,
        *(offset for start, stop, _ in secrets for offset in (start, stop)),
        len(text),
    ]
    return MASK.join(text[start:stop] for start, stop in batched(boundaries, 2))
