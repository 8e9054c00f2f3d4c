"""A short-circuit cascade of quality rules, built only from Spark SQL functions.

Each rule rejects documents based on text measures. Rules are profiled on a sample and ordered by
rejections per unit of cost, so low-quality documents are rejected early and cheaply. The order
affects only the cost and which rule is reported; it never changes which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import PositionalTable, select_aliased
from tablelearn.llm.words import WORD, split_words

PHRASE_WORDS = 8


@dataclass(frozen=True)
class Document:
    """The input to a rule. ``document[name]`` returns one of the ``MEASURES``, evaluated lazily."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, measure: str) -> Column:
        if measure in self.known:
            return self.known[measure]
        return MEASURES[measure](self).cast("bigint")


Rule = Callable[[Document], Column]

MEASURES: dict[str, Callable[[Document], Column]] = {
    "n_words": lambda doc: F.size(doc.words),
    "word_chars": lambda doc: F.length(F.array_join(doc.words, "")),
    "n_symbols": lambda doc: F.regexp_count(doc.text, F.lit(r"[#*$%&|<>]")),
    "n_capitals": lambda doc: F.regexp_count(doc.text, F.lit(r"\p{Lu}")),
    "n_non_letters": lambda doc: F.regexp_count(
        doc.text, F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")
    ),
    "n_lines": lambda doc: F.size(_lines(doc.text)),
    "n_dup_lines": lambda doc: _evaluate_once(_lines(doc.text), _count_duplicates),
    "n_stutters": lambda doc: F.size(
        F.filter(doc.words, lambda word, i: word == F.get(doc.words, i - 1))
    ),
    "n_repeat_words": lambda doc: _words_in_repeated_phrases(doc.words),
}

# Minimum requirements for any training text.
BASE_RULES: dict[str, Rule] = {
    "too_short": lambda doc: doc["n_words"] < 20,
    "repeated_phrases": lambda doc: 100 * doc["n_repeat_words"] > 30 * doc["n_words"],
}

# The additional rules follow the heuristics of Rae et al. (2021), relaxed for multilingual text.
RULES: dict[str, Rule] = BASE_RULES | {
    "repeated_lines": lambda doc: 100 * doc["n_dup_lines"] > 50 * doc["n_lines"],
    "stuttering": lambda doc: 100 * doc["n_stutters"] > 40 * doc["n_words"],
    "symbols": lambda doc: 100 * doc["n_symbols"] > 10 * doc["n_words"],
    "odd_word_length": lambda doc: _evaluate_once(
        doc["word_chars"],
        lambda chars: ~chars.between(2 * doc["n_words"], 15 * doc["n_words"]),
    ),
    "mostly_capitals": lambda doc: 100 * doc["n_capitals"] > 40 * doc["word_chars"],
    "few_letters": lambda doc: 100 * doc["n_non_letters"] > 50 * doc["word_chars"],
}


@dataclass(frozen=True)
class RuleProfile:
    """The count and per-rule timings of sampled documents rejected by the same set of rules."""

    documents: int
    rejected_by: frozenset[str]
    nanoseconds: Mapping[str, int]


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    text: str = "text",
) -> DataFrame:
    """Add the measures named in ``report``, ``kept``, and ``rejected_by`` (the first failed rule).

    Each row is evaluated on its full text, without a shuffle. About ``sample_rows`` documents are
    sampled to order the rules. Null text is treated as empty, so it is too short. Duplicate rows get
    the same result, and empty input returns an empty result. A rule that evaluates to null passes.
    """
    order = optimise_rule_order(
        profile_rules(docs, rules, sample_rows, text), list(rules)
    )
    return apply_rule_cascade(docs, {name: rules[name] for name in order}, report, text)


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input schema."""
    columns = PositionalTable(docs)
    evaluated_df = evaluate_quality(columns.table, rules, text=columns.name_of(text))
    return columns.restore(evaluated_df.where("kept"))


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int, text: str = "text"
) -> list[RuleProfile]:
    """Run and time every rule on a sample, reading the executor's clock between rules."""
    texts = select_aliased(docs, text=text)
    sample = texts.sample(
        fraction=min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    )
    clock = (
        F.reflect(F.lit("java.lang.System"), F.lit("nanoTime"))
        .cast("bigint")
        .alias("clock")
    )

    def time_rules(doc: Document) -> Column:
        results = [*(rule(doc) for rule in rules.values()), F.lit(False)]
        return F.array(
            *(F.struct(clock, result.alias("rejects")) for result in results)
        )

    timings = sample.select(
        _evaluate_on_document(F.col("text"), time_rules)[0].alias("laps")
    )
    duration_exprs = (
        f"sum(laps[{i + 1}].clock - laps[{i}].clock)" for i in range(len(rules))
    )
    totals = timings.groupBy("laps.rejects").agg(
        F.count("*"), *map(F.expr, duration_exprs)
    )
    return [
        RuleProfile(
            doc_count,
            frozenset(name for i, name in enumerate(rules) if is_rejected[i]),
            dict(zip(rules, nanoseconds, strict=True)),
        )
        for is_rejected, doc_count, *nanoseconds in totals.collect()
    ]


def optimise_rule_order(
    profiles: Sequence[RuleProfile], names: Sequence[str]
) -> list[str]:
    """Order rules greedily by rejections per nanosecond on the documents not yet rejected.

    Rules that reject no additional documents come last, cheapest first.
    """

    def get_cost(name: str) -> int:
        return max(sum(profile.nanoseconds[name] for profile in profiles), 1)

    def get_efficiency(name: str) -> float:
        return sum(
            profile.documents for profile in profiles if name in profile.rejected_by
        ) / get_cost(name)

    order, remaining = [], sorted(names, key=get_cost)
    while remaining:
        order.append(max(remaining, key=get_efficiency))
        remaining.remove(order[-1])
        profiles = [
            profile for profile in profiles if order[-1] not in profile.rejected_by
        ]
    return order


def apply_rule_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule],
    report: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Apply rules as ``evaluate_quality`` does, but in the given order. Reuses reported measures."""

    def apply_rules(doc: Document, values: Column) -> Column:
        precomputed = {name: values[name] for name in report}
        measured_doc = Document(doc.text, doc.words, precomputed)
        failures = [F.when(rule(measured_doc), name) for name, rule in rules.items()]
        first_failure = F.coalesce(*failures, F.lit(None).cast("string"))
        return F.struct(
            *(precomputed[name].alias(name) for name in report),
            first_failure.alias("rejected_by"),
        )

    def evaluate_document(doc: Document) -> Column:
        measures = F.struct(*(doc[name].alias(name) for name in report))
        return _evaluate_once(measures, lambda values: apply_rules(doc, values))

    columns = PositionalTable(docs)
    # Use a generator so that a downstream filter on the result cannot re-evaluate the rules.
    evaluated_df = columns.table.select(
        "*", F.inline_outer(_evaluate_on_document(columns[text], evaluate_document))
    )
    flagged_df = evaluated_df.withColumn("kept", F.isnull("rejected_by"))
    return columns.restore(flagged_df, [*report, "kept", "rejected_by"])


def _evaluate_on_document(text: Column, func: Callable[[Document], Column]) -> Column:
    """Return the result of ``func`` in a one-element array, splitting the text into words once."""
    non_null_text = F.coalesce(text, F.lit(""))
    return F.transform(
        F.array(split_words(text)), lambda words: func(Document(non_null_text, words))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of plan rewrites or how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count the words covered by n-grams of ``PHRASE_WORDS`` words that occur at least twice.

    A hash check rules out duplicates for most texts. Only the rest need their n-grams sorted.
    """
    starts = F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(PHRASE_WORDS)]

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            neighbours = (F.get(sorted_ngrams, i + step)["phrase"] for step in (-1, 1))
            return ngram["phrase"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(F.lit(PHRASE_WORDS), start - F.get(positions, i - 1))

        return F.aggregate(
            F.transform(positions, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    has_no_duplicates = (F.size(words) <= PHRASE_WORDS) | (
        _evaluate_once(hashes, _count_duplicates) == 0
    )
    duplicate_starts = _evaluate_once(
        F.sort_array(F.transform(starts, to_ngram_struct)), find_duplicate_starts
    )
    return F.when(has_no_duplicates, 0).otherwise(
        _evaluate_once(duplicate_starts, count_covered_words)
    )
