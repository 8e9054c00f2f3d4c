"""Mixing sources to target weights by capped water-filling.

Each source is allocated a share of the budget proportional to its weight, capped at a maximum
number of epochs. Budget that a capped source cannot fill is redistributed to the others by weight.
Every document is repeated once per full epoch, and a seeded sample covers the fractional epoch.

Only totals per source and hash bucket (the ``lot`` column) are shuffled, plus the document sizes in
one bucket per source. The sources table is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.draws import uniform
from tablelearn.llm.batches import PositionalTable
from tablelearn.llm.words import split_words
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.running import with_running_totals
from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.runtime.scratch import stage_table

# Hash buckets per source. At most one is partially sampled; the rest are taken or skipped in full.
NUM_BUCKETS = 4096

# Adds a non-negative ``weight`` to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name. ``None`` matches the null source; unlisted ones get ``default``."""
    _validate_weights([*weights.values(), default])

    def assign_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sources.join(weights_df, F.expr("source <=> name"), "left")
        return joined.drop("name").fillna(default, "weight")

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted in code-point order with nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_unnamed", F.isnull("source"))
        ranked = with_running_totals(flagged, [], ["is_unnamed", "source"], place="1")
        weight_index = ((F.col("running_place") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit([*map(float, weights)])[weight_index].alias("weight"),
        )

    return assign_weights


def with_mix_plan(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target``, and ``copies`` to emit.

    The budget is ``budget_share`` times the total word count; if it exceeds the combined caps,
    every source with a positive weight is sampled at its cap. ``copies`` never exceeds
    ``ceil(max_epochs)``. The result is deterministic for a given seed, regardless of row order or
    partitioning. Each source is within half a document (including exact duplicates) of its target.

    Null texts have size 0, and null sources are grouped as one source. A source with no words has
    target 0 and no copies. Rows with the same key, source and text are each counted and get the
    same number of copies. Empty input returns an empty result.
    """
    if not (budget_share >= 0 and max_epochs > 0):
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    positional = PositionalTable(docs)
    source_name = positional[source_col].cast("string")
    bucketed_docs = positional.table.select(
        "*",
        source_name.alias("source"),
        F.coalesce(F.concat(F.lit("="), source_name), F.lit("")).alias("source_key"),
        F.size(split_words(positional[text_col])).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), positional[key_col], positional[text_col]).alias(
            "draw"
        ),
    ).withColumn("lot", F.pmod("draw", F.lit(NUM_BUCKETS)).cast("int"))
    doc_sizes = stage_table(
        bucketed_docs.select("source_key", "source", "lot", "draw", "size"), "sizes"
    )
    sources = aggregate_by(
        aggregate_by(doc_sizes, ["source_key", "source", "lot"], size="sum(size)"),
        ["source_key", "source"],
        source_size="sum(size)",
        lots="sort_array(collect_list(struct(size, lot)), false)",
    )
    weighted_sources = stage_table(
        weighting(stage_table(sources, "sources")), "weighted-sources"
    )
    targets = with_targets(weighted_sources, budget_share, max_epochs).selectExpr(
        "*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
    )
    bucket_plan = LookupTable.of(
        targets.selectExpr(
            "source_key", "source_size", "target", "epochs", _sampled_buckets_sql(seed)
        )
    )
    plan = LookupTable.of(
        bucket_plan.table.join(
            _find_sampling_cutoffs(doc_sizes, bucket_plan), "source_key", "left"
        )
    )
    copies = F.expr(
        "epochs + if(lot = split_lot, if(draw <= last_draw, 1, 0), "
        "bit_get(sampled[int(lot DIV 64)], lot % 64))"
    )
    planned_docs = plan.attach(bucketed_docs, ["source_key"]).withColumn(
        "copies", copies
    )
    return positional.restore(planned_docs, ["size", "source_size", "target", "copies"])


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Repeat each row as many times as ``with_mix_plan`` specifies, keeping the input schema."""
    positional = PositionalTable(docs)
    col_names = map(positional.name_of, (key_col, source_col, text_col))
    planned_docs = with_mix_plan(
        positional.table, weighting, budget_share, max_epochs, seed, *col_names
    )
    return positional.restore(
        planned_docs.selectExpr("*", "explode(array_repeat(true, int(copies)))")
    )


def with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with ``source_size`` and ``weight`` columns.

    The water-filling level is the number of words per unit of weight. It rises as more sources hit
    their caps and free up budget for the rest. Each iteration runs one small aggregation.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _find_sampling_cutoffs(doc_sizes: DataFrame, bucket_plan: LookupTable) -> DataFrame:
    """Find the hash cutoff (``last_draw``) that best meets each partially sampled bucket's quota."""
    partial_buckets = bucket_plan.select("source_key", "split_lot AS lot", "quota")
    candidate_docs = partial_buckets.attach(doc_sizes, ["source_key", "lot"], "inner")
    sizes_by_hash = aggregate_by(
        candidate_docs, ["source_key", "quota", "draw"], size="sum(size)"
    )
    running_totals = with_running_totals(
        sizes_by_hash, ["source_key"], ["draw"], size="size"
    )
    selected = running_totals.where("running_size - size / 2 < quota")
    return aggregate_by(selected, ["source_key"], last_draw="max(draw)")


def _sampled_buckets_sql(seed: int) -> str:
    """Build the SQL for ``sampled``, a bitmap of the buckets in a source's fractional epoch.

    Buckets are processed largest first. Each is selected with probability ``needed / remaining``,
    unless one choice would force a larger error than the other. Small buckets therefore offset the
    sampling error of large ones, and the total ends within about one small bucket of the target.
    Any shortfall is filled from the last skipped bucket, and any excess is trimmed from the last
    selected one. That bucket is ``split_lot``, and ``quota`` is the word count to sample from it.
    """
    overshoot = "greatest(item.size - state.needed, 0D)"
    shortfall = "greatest(state.needed - (state.remaining - item.size), 0D)"
    is_sampled = f"{uniform('mix', seed, 'source_key', 'item.lot')} * state.remaining < state.needed"
    set_bit = "(bits, place) -> bits | if(place = item.lot DIV 64, shiftleft(1L, item.lot % 64), 0L)"
    sentinel_bucket = "named_struct('size', 0L, 'lot', -1)"
    return f"""
        inline(aggregate(
            lots,
            named_struct(
                'needed', target - epochs * source_size,
                'remaining', source_size,
                'taken', {sentinel_bucket},
                'left_out', {sentinel_bucket},
                'bitmap', array_repeat(0L, {NUM_BUCKETS // 64})),
            (state, item) -> if(
                if({overshoot} = {shortfall}, {is_sampled}, {overshoot} < {shortfall}),
                named_struct(
                    'needed', state.needed - item.size,
                    'remaining', state.remaining - item.size,
                    'taken', if(item.size > 0, item, state.taken),
                    'left_out', state.left_out,
                    'bitmap', transform(state.bitmap, {set_bit})),
                named_struct(
                    'needed', state.needed,
                    'remaining', state.remaining - item.size,
                    'taken', state.taken,
                    'left_out', if(item.size > 0, item, state.left_out),
                    'bitmap', state.bitmap)),
            state -> array(named_struct(
                'sampled', state.bitmap,
                'split_lot', CASE
                    WHEN state.needed > 0 THEN state.left_out.lot
                    WHEN state.needed < 0 THEN state.taken.lot END,
                'quota', state.needed + if(state.needed < 0, state.taken.size, 0)))))"""


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("weights must be finite and not negative")
