"""Near-duplicate document detection with SimHash, using a grid of per-segment bit counts.

Each fingerprint is split into segments, and each segment's bit count is one coordinate of a grid
cell. Flipping a bit changes one coordinate by one, so the Manhattan distance between two cells is a
lower bound on the Hamming distance between their fingerprints. A range join on the grid therefore
has no false negatives, and each candidate pair is verified by its exact Hamming distance.
"""

from __future__ import annotations

from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import (
    PositionalTable,
    as_bytes,
    select_aliased,
    with_computed_columns,
)
from tablelearn.llm.components import with_component_ids
from tablelearn.operators.lookup import LookupTable, get_shuffle_partitions
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import stage_table

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
_SHINGLE_BATCH_SIZE = 1 << 16


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is treated as one shingle. Null texts and texts without words get zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [[_compute_fingerprint(doc, shingle_words) for doc in as_bytes(texts)]]

    return with_computed_columns(docs, [text], "fingerprint bigint", fingerprint_batch)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    segment_bits: int = 2,
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``a < b`` within Hamming distance ``max_distance``.

    Input fingerprints must be distinct; the output may contain duplicate pairs. Each fingerprint is
    exploded to the cells within half that distance, and a join on cell yields the candidates. With
    two-bit segments the grid has 3^32 cells, so about one in 4 * 10^10 unrelated pairs collides at
    distance 2, and even a very large near-duplicate cluster causes little skew. Each fingerprint
    expands to about 49 cells for a distance of 1 or 2, and about 1,200 for 3 or 4.
    """
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError(
            f"{FINGERPRINT_BITS} bits cannot be cut into segments of {segment_bits}"
        )
    # The explode multiplies the rows, so repartition for full parallelism even with few input files.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    points = repartitioned.selectExpr("*", f"{_grid_cell_sql(segment_bits)} AS cell")
    left = _explode_neighbour_cells(points, (max_distance + 1) // 2, segment_bits).toDF(
        "a", "way_a", "cell"
    )
    right = _explode_neighbour_cells(points, max_distance // 2, segment_bits).toDF(
        "b", "way_b", "cell"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could pick a broadcast.
    candidates = left.join(right.hint("merge"), "cell").where(
        "a < b AND (way_a & way_b) = 0"
    )
    return candidates.where(f"bit_count(a ^ b) <= {max_distance}").select("a", "b")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    The component id is the smallest key in the connected component of equal or close fingerprints.
    All texts without words are in one group. Rows with a null key are grouped as usual, and a group
    with only null keys has a null id. Empty input gives an empty result.
    """
    grouped = _group_near_duplicates(
        select_aliased(docs, id=key, text=text), shingle_words, max_distance
    )
    return grouped.select(
        F.col("identity.id").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest key is kept, nulls last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same key and text.
    """
    grouped = _group_near_duplicates(
        select_aliased(docs, id=key, text=text), shingle_words, max_distance
    )
    representatives = aggregate_by(grouped, ["root"], identity="min(identity)").drop(
        "root"
    )
    positional = PositionalTable(docs)
    # Matching the join key's type exactly lets the join reuse the deduplication shuffle.
    join_key = _row_sort_key(positional[key], positional[text]).cast(
        representatives.schema["identity"].dataType
    )
    deduplicated = positional.table.withColumn("identity", join_key).dropDuplicates(
        ["identity"]
    )
    return positional.restore(
        deduplicated.join(representatives.hint("merge"), "identity")
    )


def _group_near_duplicates(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each row to a connected component, deduplicating fingerprints before the pair search."""
    keyed = texts.select(
        _row_sort_key(F.col("id"), F.col("text")).alias("identity"), "text"
    )
    fingerprints = stage_table(
        with_fingerprints(keyed, shingle_words).drop("text"), "fingerprints"
    )
    distinct = aggregate_by(
        fingerprints, ["fingerprint"], first_id="min(identity.id)", copies="count(1)"
    )
    nodes = stage_table(distinct, "distinct-fingerprints")
    components = with_component_ids(
        nodes.withColumnRenamed("fingerprint", "node"),
        find_near_duplicate_pairs(nodes, max_distance),
    )
    duplicates = components.where(
        "copies > 1 OR node != root OR NOT component_id <=> first_id"
    )
    group_lookup = LookupTable.of(
        duplicates.selectExpr("node AS fingerprint", "root", "component_id")
    )
    return group_lookup.attach(fingerprints, ["fingerprint"]).selectExpr(
        "identity",
        "fingerprint",
        "coalesce(root, fingerprint) AS root",
        "coalesce(component_id, identity.id) AS component_id",
    )


def _row_sort_key(key: Column, text: Column) -> Column:
    """Build a struct that sorts by key, nulls last, with a text hash to distinguish duplicate keys."""
    return F.struct(
        key.isNull().alias("unnamed"), key.alias("id"), F.xxhash64(text).alias("hash")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    bit_weights = np.zeros(FINGERPRINT_BITS, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), signed=True)


def _grid_cell_sql(segment_bits: int) -> str:
    """Build SQL that replaces each fingerprint segment with its unary-encoded bit count.

    With this encoding, adjacent grid cells differ by exactly one bit.
    """
    mask = (1 << segment_bits) - 1
    return " | ".join(
        f"shiftleft(shiftleft(1L, bit_count(shiftright(fingerprint, {offset}) & {mask}L)) - 1, {offset})"
        for offset in range(0, FINGERPRINT_BITS, segment_bits)
    )


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Emit a row per fingerprint and cell within Manhattan ``radius``; ``way`` is the XOR mask."""
    bit_masks = [1 << bit for bit in range(FINGERPRINT_BITS - 1)] + [
        -(1 << FINGERPRINT_BITS - 1)
    ]
    xor_masks = (
        sum(flips)
        for distance in range(radius + 1)
        for flips in combinations(bit_masks, distance)
    )
    exploded = points.selectExpr(
        "*", f"explode(array({', '.join(f'{mask}L' for mask in xor_masks)})) AS way"
    )
    low_bits_mask = sum(
        1 << bit for bit in range(FINGERPRINT_BITS) if (bit + 1) % segment_bits
    )
    is_unary = f"(shiftright(cell, 1) & ~cell & {low_bits_mask}L) = 0"
    return exploded.selectExpr("fingerprint", "way", "cell ^ way AS cell").where(
        is_unary
    )
