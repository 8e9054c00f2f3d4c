"""Exchange clustering of words by their bigram contexts (Kneser and Ney, 1993).

Each sweep reassigns every unit to the class that most increases the likelihood of the class bigram
model. As in the distributed variant of Uszkoreit and Brants (2008), each sweep aggregates bigram
counts by the current classes, and the classes of a unit's neighbours stay fixed until the next
sweep. A task reassigns one block of units using a local copy of the class counts.

Bigrams and class assignments stay in DataFrames as packed arrays. Bigrams are staged once, in
shards that never cross a block boundary, so a sweep does not sort them and shuffles one row of
partial sums per shard. Data collected to the driver is bounded: the class counts, one page of
assignments to broadcast and, once each, a histogram of the units and the contexts of the first
block, which are used to seed the classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import split_batches, with_computed_columns
from tablelearn.llm.packing import (
    compress_array,
    pack_varints,
    decompress_array,
    unpack_varints,
)
from tablelearn.runtime.scratch import stage_table

# Id of both the end-of-text unit and the class reserved for it.
END = 0
# Number of units per reassignment block.
_BLOCK = 1 << 13
_BLOCKS_PER_TASK = 64
# Log2 of the number of units per page. A task holds one page of class assignments at a time.
_PAGE_BITS = 24
# Approximate number of tokens whose bigrams are merged into one shard.
_SHARD_TOKENS = 1 << 20
# Units that together account for at most this fraction of all bigrams are reassigned in one batch.
_STEP_FRACTION = 1e-4
# Convergence threshold for the per-token log-likelihood gain of a sweep.
_MIN_GAIN = 1e-3
# Keep row groups small: rows are large, and a reader buffers up to a full row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def fit_exchange_clustering(
    sequences: DataFrame,
    extract_units: Callable[[pa.RecordBatch], np.ndarray],
    counts: DataFrame,
    num_units: int,
    first_word_unit: int,
    classes: int,
    max_sweeps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster units with zero-based ids, in descending frequency from ``first_word_unit`` on.

    ``extract_units`` returns the unit ids of a batch of ``sequences`` in order, with ``END`` after
    each text. ``counts(unit, count)`` sums to their token count and is used only for load
    balancing. Returns a DataFrame mapping ``unit`` to ``word_class``, and the class bigram counts.
    Class ids run from 1 to ``classes``, plus ``END``. Ties go to the lowest id, so the result is
    deterministic.
    """
    spark = sequences.sparkSession
    width = 2 * (classes + 1)
    bigrams = _build_sharded_bigrams(
        sequences,
        extract_units,
        _compute_shard_boundaries(counts, num_units),
        num_units.bit_length(),
    )
    bigrams = stage_table(bigrams, "bigrams", _SMALL_ROW_GROUP_OPTIONS)

    def aggregate_counts(assigned: DataFrame) -> tuple[DataFrame, np.ndarray]:
        assigned = stage_table(assigned, "classes")
        broadcast_page = (
            _broadcast_assignments(assigned)
            if num_units.bit_length() <= _PAGE_BITS
            else None
        )
        shard_contexts = _compute_shard_contexts(
            bigrams, assigned, broadcast_page, num_units, width
        )
        blocks = _aggregate_block_contexts(shard_contexts, assigned, num_units, width)
        blocks = stage_table(blocks, "contexts", _SMALL_ROW_GROUP_OPTIONS)
        if broadcast_page is not None:
            broadcast_page.destroy()
        cell_totals = (
            blocks.select(F.posexplode("by_class")).groupBy("pos").sum("col").toArrow()
        )
        class_counts = np.bincount(
            *(column.to_numpy() for column in cell_totals.columns)
        )
        return blocks, class_counts.reshape(-1, width)

    def initialize_classes(block_ids: pa.Array) -> list:
        """Give the most frequent words their own classes, to serve as initial context features."""
        assigned = []
        for block_id in block_ids.to_pylist():
            unit_ids = np.arange(
                block_id * _BLOCK, min((block_id + 1) * _BLOCK, num_units)
            )
            ranks = np.minimum(unit_ids - first_word_unit + 1, classes)
            assigned.append(
                np.select(
                    [unit_ids == END, unit_ids < first_word_unit], [END, classes], ranks
                )
            )
        return [[*map(compress_array, assigned)]]

    block_ids = spark.range(-(-num_units // _BLOCK)).toDF("part")
    blocks, _ = aggregate_counts(
        with_computed_columns(
            block_ids, ["part"], "assigned binary", initialize_classes
        )
    )
    (first_block_contexts,) = blocks.where("part = 0").select("contexts").collect()[0]
    seeds = _select_class_seeds(
        _decompress_contexts(first_block_contexts, width), classes
    )
    blocks, class_counts = aggregate_counts(
        _reassign_classes(blocks, _assign_to_seeds, seeds)
    )

    for _ in range(max_sweeps):
        new_blocks, new_class_counts = aggregate_counts(
            _reassign_classes(blocks, _run_exchange_sweep, class_counts)
        )
        gain = _compute_log_likelihood(new_class_counts) - _compute_log_likelihood(
            class_counts
        )
        if gain > 0:
            blocks, class_counts = new_blocks, new_class_counts
        if gain < _MIN_GAIN:
            break

    def decompress_assignments(assigned: pa.Array) -> list:
        return [
            [
                decompress_array(packed).astype(np.int32)
                for packed in assigned.to_pylist()
            ]
        ]

    class_lists = with_computed_columns(
        blocks.select("part", "assigned"),
        ["assigned"],
        "own array<int>",
        decompress_assignments,
    )
    exploded_df = class_lists.select("part", F.posexplode("own"))
    assigned = exploded_df.selectExpr(
        f"int(part * {_BLOCK} + pos) AS unit", "col AS word_class"
    )
    return assigned, class_counts[:, : classes + 1]


def _compute_shard_boundaries(counts: DataFrame, num_units: int) -> np.ndarray:
    """Return the first bigram key of each shard.

    Every block starts a new shard, and a frequent unit can span many shards. Units whose ids share
    their 12 most significant bits are assumed to be equally frequent.
    """
    bin_width = "shiftleft(1, greatest(int(log2(unit + 1)) - 11, 0))"
    histogram = (
        counts.groupBy(F.expr(f"unit - unit % {bin_width} AS run"))
        .sum("count")
        .toArrow()
    )
    bin_starts, token_counts = (
        column.to_numpy() for column in histogram.sort_by("run").columns
    )
    bin_edges = np.append(bin_starts, num_units)
    cumulative_counts = np.append(0, token_counts.cumsum())
    split_points = np.arange(_SHARD_TOKENS, cumulative_counts[-1], _SHARD_TOKENS)
    fractions, key_prefixes = np.modf(
        2 * np.interp(split_points, cumulative_counts, bin_edges)
    )
    neighbours = np.interp(
        fractions * cumulative_counts[-1], cumulative_counts, bin_edges
    ).astype(np.int64)
    bits = num_units.bit_length()
    block_starts = np.arange(0, num_units, _BLOCK)
    return np.union1d(
        key_prefixes.astype(np.int64) << bits | neighbours, 2 * block_starts << bits
    )


def _build_sharded_bigrams(
    sequences: DataFrame,
    extract_units: Callable[..., np.ndarray],
    shard_starts: np.ndarray,
    bits: int,
) -> DataFrame:
    """Count bigrams in both directions, with one row per shard and ``page`` of neighbours.

    A key packs the unit id, a direction bit (set if the neighbour comes first), and the neighbour
    id in ``bits`` bits. In the output, unit ids are relative to their block, ``part``, and
    neighbour ids are relative to their page. Keys are delta-encoded.
    """
    page_bits = min(bits, _PAGE_BITS)

    def shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(count_bigrams_by_shard, split_batches(batches))

    def count_bigrams_by_shard(chunk: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = np.unique(
            _encode_bigram_keys(np.append(END, extract_units(chunk)), bits),
            return_counts=True,
        )
        sizes = np.diff(np.searchsorted(keys, shard_starts), append=len(keys))
        shards = np.flatnonzero(sizes)
        offsets = np.append(0, sizes[shards].cumsum())
        deltas = np.diff(keys, prepend=0)
        deltas[offsets[:-1]] = keys[offsets[:-1]] - shard_starts[shards]
        columns = [
            shards,
            sizes[shards],
            pack_varints(deltas, offsets),
            pack_varints(counts, offsets),
        ]
        return pa.record_batch(columns, ["shard", "size", "gaps", "counts"])

    def merge_shard(partials: pa.Table) -> pa.Table:
        block_id, start = divmod(
            shard_starts[partials["shard"][0].as_py()], 2 * _BLOCK << bits
        )
        deltas = unpack_varints(partials["gaps"].combine_chunks())
        sizes = partials["size"].to_numpy()
        # The delta encoding of each partial result restarts from the start of the shard.
        offsets = sizes.cumsum() - sizes
        deltas[offsets[1:]] -= np.add.reduceat(deltas, offsets)[:-1]
        keys, counts = _sums(
            deltas.cumsum(), unpack_varints(partials["counts"].combine_chunks())
        )
        keys += start
        pages = (keys & (1 << bits) - 1) >> page_bits
        keys = keys >> bits << page_bits | keys & (1 << page_bits) - 1
        rows = []
        for page in np.flatnonzero(np.bincount(pages)):
            in_page = pages == page
            deltas = compress_array(np.diff(keys[in_page], prepend=0))
            page_counts = compress_array(counts[in_page])
            rows.append(
                {"part": block_id, "page": page, "gaps": deltas, "counts": page_counts}
            )
        return pa.Table.from_pylist(rows)

    partial_counts = sequences.mapInArrow(
        shard_batches, "shard bigint, size bigint, gaps binary, counts binary"
    )
    output_schema = "part bigint, page bigint, gaps binary, counts binary"
    return partial_counts.groupBy("shard").applyInArrow(merge_shard, output_schema)


def _encode_bigram_keys(path: np.ndarray, bits: int) -> np.ndarray:
    first, second = path[:-1], path[1:]
    return np.append(2 * first << bits | second, 2 * second + 1 << bits | first)


def _broadcast_assignments(assigned: DataFrame) -> Broadcast:
    """Broadcast the class assignments, which must fit in a single page."""
    blocks = assigned.toArrow().sort_by("part")["assigned"].to_pylist()
    page = np.concatenate([*map(decompress_array, blocks)])
    return assigned.sparkSession.sparkContext.broadcast(page)


def _compute_shard_contexts(
    bigrams: DataFrame,
    assigned: DataFrame,
    broadcast_page: Broadcast | None,
    num_units: int,
    width: int,
) -> DataFrame:
    """Compute each bigram row's partial ``contexts`` counts, at offset ``start`` in its block.

    Without ``broadcast_page``, bigrams are co-partitioned with their page's class assignments and
    sorted so that the assignments come first.
    """
    page_bits = min(num_units.bit_length(), _PAGE_BITS)

    def count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = (
            broadcast_page.value
            if broadcast_page
            else np.zeros(1 << page_bits, np.min_scalar_type(width))
        )
        for row in _iter_rows(batches):
            if row["gaps"] is None:
                block_classes = decompress_array(row["assigned"])
                page[row["part"] * _BLOCK % len(page) :][
                    : len(block_classes)
                ] = block_classes
                continue
            keys = decompress_array(row["gaps"]).astype(np.int64).cumsum()
            flat_indices = (keys >> page_bits) * (width // 2)
            start = flat_indices[0]
            flat_indices -= start
            flat_indices += page[keys & (1 << page_bits) - 1]
            sums = compress_array(
                np.bincount(flat_indices, decompress_array(row["counts"]))
            )
            yield pa.record_batch(
                {"part": [row["part"]], "start": [start], "contexts": [sums]}
            )

    if broadcast_page is None:
        num_salts = assigned.sparkSession.sparkContext.defaultParallelism
        replicated_assignments = assigned.selectExpr(
            "*",
            f"shiftright(part * {_BLOCK}, {page_bits}) AS page",
            f"explode(sequence(0, {num_salts - 1})) AS lane",
        )
        bigrams = (
            bigrams.withColumn("lane", F.crc32("gaps") % num_salts)
            .unionByName(replicated_assignments, allowMissingColumns=True)
            .repartition("page", "lane")
            .sortWithinPartitions("page", F.isnull("assigned"))
        )
    return bigrams.mapInArrow(
        count_contexts, "part bigint, start bigint, contexts binary"
    )


def _aggregate_block_contexts(
    shard_contexts: DataFrame, assigned: DataFrame, num_units: int, width: int
) -> DataFrame:
    """Build each unit's context vector: successor class counts, then predecessor class counts.

    Returns one row per block with its ``contexts``, ``assigned`` classes and ``by_class`` totals.
    """
    num_cells = min(num_units, _BLOCK) * width

    def merge_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in groupby(_iter_rows(batches), itemgetter("part")):
            sums = np.zeros(num_cells)
            for row in rows:
                if row["contexts"] is None:
                    packed_classes = row["assigned"]
                else:
                    partial_sums = decompress_array(row["contexts"])
                    sums[row["start"] :][: len(partial_sums)] += partial_sums
            block_classes = decompress_array(packed_classes)
            sums = sums[: len(block_classes) * width]
            by_class = _sum_by_class(block_classes, sums.reshape(-1, width)).ravel()
            columns = [[block_id], [packed_classes], [compress_array(sums)], [by_class]]
            yield pa.record_batch(columns, ["part", "assigned", "contexts", "by_class"])

    # Rows are expensive for their size, so set the partition count to prevent AQE coalescing.
    spark = assigned.sparkSession
    num_blocks = -(-num_units // _BLOCK)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = min(
        num_blocks, parallelism * -(-num_blocks // (parallelism * _BLOCKS_PER_TASK))
    )
    return (
        shard_contexts.unionByName(assigned, allowMissingColumns=True)
        .repartitionById(num_partitions, F.col("part").cast("int"))
        .sortWithinPartitions("part")
        .mapInArrow(
            merge_contexts,
            "part bigint, assigned binary, contexts binary, by_class array<double>",
        )
    )


def _reassign_classes(
    blocks: DataFrame, assign_fn: Callable[..., np.ndarray], table: np.ndarray
) -> DataFrame:
    """Compute new class assignments for each block with ``assign_fn(assigned, contexts, table)``."""

    def reassign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            current_classes = decompress_array(row["assigned"]).astype(np.int64)
            new_classes = assign_fn(
                current_classes,
                _decompress_contexts(row["contexts"], table.shape[1]),
                table,
            )
            yield pa.record_batch(
                {"part": [row["part"]], "assigned": [compress_array(new_classes)]}
            )

    return blocks.drop("by_class").mapInArrow(
        reassign_blocks, "part bigint, assigned binary"
    )


def _select_class_seeds(contexts: np.ndarray, classes: int) -> np.ndarray:
    """Select class seeds farthest-first, using the log-likelihood loss of a merge as distance."""

    def log_likelihood(rows: np.ndarray) -> np.ndarray:
        return _x_log_x(rows).sum(axis=1) - _x_log_x(rows.sum(axis=1))

    seeds = [contexts[END]]
    candidates = np.delete(contexts, END, axis=0)
    candidates = candidates[np.argsort(-candidates.sum(axis=1), kind="stable")]
    baseline = log_likelihood(candidates)
    losses = np.full(len(candidates), np.inf)
    for _ in range(classes):
        seed_index = losses.argmax()
        seeds.append(candidates[seed_index])
        losses = np.minimum(
            losses,
            baseline
            + baseline[seed_index]
            - log_likelihood(candidates + candidates[seed_index]),
        )
    return np.array(seeds)


def _assign_to_seeds(
    assigned: np.ndarray, contexts: np.ndarray, founders: np.ndarray
) -> np.ndarray:
    """Assign each unit to the seed in ``founders`` that minimizes the log-likelihood loss."""
    assigned = assigned.copy()
    for batch in _batch_movable_units(assigned, contexts, np.inf):
        assigned[batch] = _compute_likelihood_gains(
            *_find_nonzero_cells(contexts[batch]), founders
        ).argmax(axis=1)
    return assigned


def _run_exchange_sweep(
    assigned: np.ndarray, contexts: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Reassign each unit to its best class: frequent units one at a time, rare units in batches."""
    assigned, table = assigned.copy(), table.copy()
    flat_table = table.ravel()
    for batch in _batch_movable_units(assigned, contexts, _STEP_FRACTION * table.sum()):
        (rows, columns, counts), current_classes = (
            _find_nonzero_cells(contexts[batch]),
            assigned[batch],
        )
        flat_indices = current_classes[rows] * table.shape[1] + columns
        cell_counts = flat_table[flat_indices]
        class_totals = table.sum(axis=1)[current_classes]
        current_gains = np.bincount(
            rows, _x_log_x(cell_counts) - _x_log_x(cell_counts - counts)
        )
        current_gains -= _x_log_x(class_totals) - _x_log_x(
            class_totals - np.bincount(rows, counts)
        )
        gains = _compute_likelihood_gains(rows, columns, counts, table)
        gains[np.arange(len(batch)), current_classes] = current_gains
        assigned[batch] = best_classes = gains.argmax(axis=1)
        np.subtract.at(flat_table, flat_indices, counts)
        np.add.at(flat_table, best_classes[rows] * table.shape[1] + columns, counts)
    return assigned


def _batch_movable_units(
    assigned: np.ndarray, contexts: np.ndarray, weight: float
) -> list[np.ndarray]:
    """Split the movable units into batches of at most 256 units and about ``weight`` bigrams."""
    unit_totals = contexts.sum(axis=1)
    units = np.flatnonzero((unit_totals > 0) & (assigned != END))
    batch_ids = unit_totals[units].cumsum() // weight + np.arange(len(units)) // 256
    return np.split(units, _find_run_starts(batch_ids))[1:]


def _find_nonzero_cells(
    contexts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and count of each nonzero cell."""
    flat_indices = np.flatnonzero(contexts > 0)
    return *np.divmod(flat_indices, contexts.shape[1]), contexts.ravel()[flat_indices]


def _compute_likelihood_gains(
    rows: np.ndarray, seen: np.ndarray, counts: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain from adding each context vector to each class.

    Contexts are in sparse COO form: row indices ``rows``, column indices ``seen``, and ``counts``.
    """
    # Most counts are small and repeat, so evaluate each distinct (count, column) pair only once.
    unique_keys, key_inverse = np.unique(
        counts * table.shape[1] + seen, return_inverse=True
    )
    increments, columns = np.divmod(unique_keys.astype(np.int64), table.shape[1])
    terms = _x_log_x(table.take(columns, axis=1) + increments) - _x_log_x(table).take(
        columns, axis=1
    )
    class_totals = table.sum(axis=1)
    gains = np.add.reduceat(
        terms.take(key_inverse, axis=1), _find_run_starts(rows), axis=1
    ).T
    unique_totals, total_inverse = np.unique(
        np.bincount(rows, counts), return_inverse=True
    )
    gains -= (_x_log_x(class_totals + unique_totals[:, None]) - _x_log_x(class_totals))[
        total_inverse
    ]
    gains[:, END] = -np.inf
    return gains


def _compute_log_likelihood(table: np.ndarray) -> float:
    """Return the class-dependent part of the per-token log-likelihood."""
    bigram_counts = table[:, : len(table)]
    return (
        _x_log_x(bigram_counts).sum() - 2 * _x_log_x(bigram_counts.sum(axis=1)).sum()
    ) / max(bigram_counts.sum(), 1)


def _sum_by_class(assigned: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    class_counts = np.zeros((contexts.shape[1] // 2, contexts.shape[1]))
    for class_id in np.unique(assigned):
        class_counts[class_id] = contexts[assigned == class_id].sum(axis=0)
    return class_counts


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.to_pylist()[0] for row in split_batches(batches, 0))


def _decompress_contexts(contexts: bytes, width: int) -> np.ndarray:
    return decompress_array(contexts).astype(np.float64).reshape(-1, width)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = keys.argsort()
    starts = _find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
