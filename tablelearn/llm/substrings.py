"""Substring deduplication: remove repeated passages with sharded Aho-Corasick automata.

Documents are packed into shards of bounded size, which avoids key skew. Repeated passages are then
confirmed from hashes alone, in two steps:

1. A window's *anchor* is its minimum n-gram hash (its minimizer), so equal windows have equal
   anchors. Consecutive windows that take their anchor from the same position form a *stretch*,
   about 13 windows long. A stretch that occurs more than once is confirmed as a whole.
2. If stretches with the same anchor differ, such as at a passage boundary, that anchor's windows
   are counted individually.

Each shard emits one row per distinct anchor or window, so no group is larger than the number of
shards. Finally, each shard compiles its confirmed passages into an automaton and scans all its
documents with it to locate every occurrence.

Two windows are considered equal if both their anchors and a second 64-bit hash match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelearn.llm.batches import (
    ColumnAppender,
    PositionalTable,
    as_bytes,
    split_batches,
)
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import stage_table

WINDOW_WORDS = 35
SHARD_BYTES = 3 << 20

_OUTPUT_SCHEMA = (
    "n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>, "
    "kept_text string"
)
# A passage's hashes and the word range of its first occurrence in a shard. ``echoes`` is a hash of
# the offsets from there to its other occurrences in the shard, or 0 if there are none.
_OCCURRENCE_SCHEMA = (
    "anchor bigint, digest bigint, shard bigint, start int, stop int, echoes bigint"
)
_PASSAGE_WINDOW_SPEC = "PARTITION BY anchor, digest"
_IS_REPEATED_SQL = f"digest IS NOT NULL AND (echoes != 0 OR count(1) OVER ({_PASSAGE_WINDOW_SPEC}) > 1) AS recurs"
# Shards are already compressed. Keep row groups small, since a reader loads a whole one at a time.
_SHARD_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}
# Passages are split into search patterns: maximum length in windows, and maximum per automaton.
_PIECE_WINDOWS = 4
_PIECES_PER_AUTOMATON = 3000
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    text: str = "text",
) -> DataFrame:
    """Remove every word covered by a word window that occurs more than once in the corpus.

    Adds ``n_words``, ``n_removed``, ``removed`` (ranges of word positions) and ``kept_text``, which
    preserves the spacing of the remaining words. Matching is case-sensitive and runs on the original
    input. All occurrences are removed, including the first and those within one document or in
    duplicate rows. Texts shorter than a window are unchanged, and null texts are treated as empty.
    Empty input gives an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    positional = PositionalTable(docs)
    text_position = positional.place(text)
    appender = ColumnAppender(positional, _OUTPUT_SCHEMA)
    shards = _stage_shards(positional.table, shard_bytes)

    def build_windows(batch: pa.RecordBatch) -> _Windows:
        return _Windows(as_bytes(batch.column(text_position)), window_words)

    def remove_passages(
        _: int, batch: pa.RecordBatch, passages: pa.StructArray | None
    ) -> pa.RecordBatch:
        pattern_ranges = _pieces(passages, window_words) if passages else []
        return appender(
            batch,
            zip(
                *_remove_matches(as_bytes(batch.column(text_position)), pattern_ranges),
                strict=True,
            ),
        )

    stretches = _map_shards(
        shards,
        lambda shard_id, batch: build_windows(batch).stretches(shard_id),
        _OCCURRENCE_SCHEMA,
    )
    # Equal stretches have equal windows, so only one of them needs the per-window check.
    needs_window_check = f"""
        digest IS NULL OR row_number() OVER ({_PASSAGE_WINDOW_SPEC} ORDER BY shard) = 1
            AND count(1) OVER ({_PASSAGE_WINDOW_SPEC}) < sightings AS is_disputed"""
    flagged = (
        stretches.selectExpr("*", "count(1) OVER (PARTITION BY anchor) AS sightings")
        .where("sightings > 1 OR echoes != 0")
        .selectExpr(
            "anchor",
            "shard",
            "start",
            "stop",
            "echoes",
            _IS_REPEATED_SQL,
            needs_window_check,
        )
    )
    candidates = stage_table(flagged, "stretches")

    ambiguous_anchors = aggregate_by(
        candidates.where("is_disputed"), ["shard"], anchors="collect_list(anchor)"
    )
    window_occurrences = _map_shards(
        shards.join(ambiguous_anchors.hint("merge"), "shard"),
        lambda shard_id, batch, anchors: build_windows(batch).anchored_at(
            shard_id, anchors.to_numpy()
        ),
        _OCCURRENCE_SCHEMA,
    ).selectExpr("*", _IS_REPEATED_SQL)
    occurrences = candidates.unionByName(window_occurrences, allowMissingColumns=True)
    confirmed = aggregate_by(
        occurrences.where("recurs"),
        ["shard"],
        passages="collect_list(struct(echoes, start, stop))",
    )
    result = _map_shards(
        shards.join(confirmed.hint("merge"), "shard", "left"),
        remove_passages,
        appender.schema,
    )
    return positional.restore(result, appender.added)


def _stage_shards(table: DataFrame, shard_bytes: int) -> DataFrame:
    """Stage consecutive rows as compressed Arrow batches to reduce I/O in later passes."""

    def serialise_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for chunk in split_batches(batches, shard_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write_batch(chunk)
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})

    serialised = table.mapInArrow(serialise_shards, "rows binary")
    shards = serialised.select(F.monotonically_increasing_id().alias("shard"), "rows")
    return stage_table(shards, "shards", _SHARD_WRITE_OPTIONS)


def _map_shards(
    shards: DataFrame, shard_fn: Callable[..., pa.RecordBatch], schema: StructType | str
) -> DataFrame:
    """Call ``shard_fn`` with each shard's id, its rows, and the values of any joined array columns."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for batch in batches:
            for shard_id, serialised, *arrays in zip(*batch.columns, strict=True):
                shard_batch = pa.ipc.open_stream(
                    serialised.as_buffer(), options=options
                ).read_next_batch()
                yield shard_fn(
                    shard_id.as_py(), shard_batch, *(array.values for array in arrays)
                )

    return shards.mapInArrow(process_partition, schema)


class _Windows:
    """Sliding windows over a shard's documents. Positions are word offsets within the shard."""

    def __init__(self, texts: Sequence[bytes], width: int) -> None:
        self.width = width
        hashes_by_doc = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, t.split()), np.uint64)
            for t in texts
        ]
        word_hashes = np.concatenate(hashes_by_doc)
        doc_lengths = [len(hashes) for hashes in hashes_by_doc]
        # Polynomial hash prefix sums give the hash of any word range in constant time.
        self._sums = np.append(
            np.uint64(0),
            (word_hashes * _powers(_HASH_MULTIPLIER, len(word_hashes))).cumsum(),
        )
        self._inverses = _powers(pow(_HASH_MULTIPLIER, -1, 1 << 64), len(word_hashes))

        # N-grams are long enough to be rare, and short enough for windows to share them.
        ngram_size = (2 * width + 6) // 7
        ngram_hashes = self._digests(
            np.arange(len(word_hashes) - ngram_size + 1), ngram_size
        )
        doc_ends = np.repeat(np.cumsum(doc_lengths), doc_lengths)
        self.starts = np.flatnonzero(np.arange(len(word_hashes)) + width <= doc_ends)
        self.anchors = _sliding_minimum(ngram_hashes, width - ngram_size + 1)[
            self.starts
        ]
        self._ends_stretch = self.anchors == ngram_hashes[self.starts]
        self._ends_stretch |= self.starts + width == doc_ends[self.starts]
        self._ends_stretch[:-1] |= self.anchors[:-1] != self.anchors[1:]

    def stretches(self, shard_id: int) -> pa.RecordBatch:
        """Return one row per anchor, with a null digest if its stretches in this shard differ."""
        is_first = np.roll(self._ends_stretch, 1)
        anchors = self.anchors[is_first]
        starts = self.starts[is_first]
        stops = self.starts[self._ends_stretch] + self.width
        digests = self._digests(starts, stops - starts)
        return _merge_occurrences(shard_id, anchors, anchors, digests, starts, stops)

    def anchored_at(self, shard_id: int, anchors: np.ndarray) -> pa.RecordBatch:
        """Return one row per distinct window whose anchor is in ``anchors``."""
        stretch_mask = np.isin(self.anchors[self._ends_stretch], anchors)
        window_mask = stretch_mask[self._ends_stretch.cumsum() - self._ends_stretch]
        anchors = self.anchors[window_mask]
        starts = self.starts[window_mask]
        digests = self._digests(starts, self.width)
        return _merge_occurrences(
            shard_id, digests, anchors, digests, starts, starts + self.width
        )

    def _digests(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + lengths] - self._sums[starts]
        return (sums * self._inverses[starts]).view(np.int64)


def _merge_occurrences(
    shard_id: int,
    keys: np.ndarray,
    anchors: np.ndarray,
    digests: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> pa.RecordBatch:
    """Merge occurrences into one row per key, keeping the position of the first."""
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    has_mixed_digests = (
        np.bincount(
            group_ids, digests != digests[first_indices][group_ids], len(first_indices)
        )
        > 0
    )
    offset_hashes = (starts - starts[first_indices][group_ids]).astype(
        np.uint64
    ) * _HASH_MULTIPLIER
    repeat_hashes = np.zeros(len(first_indices), np.int64)
    np.add.at(
        repeat_hashes,
        group_ids,
        ((offset_hashes ^ offset_hashes >> 29) * (offset_hashes | 1)).view(np.int64),
    )
    return pa.record_batch(
        {
            "anchor": anchors[first_indices],
            "digest": pa.array(digests[first_indices], mask=has_mixed_digests),
            "shard": np.full(len(first_indices), shard_id),
            "start": starts[first_indices].astype(np.int32),
            "stop": stops[first_indices].astype(np.int32),
            "echoes": repeat_hashes,
        }
    )


def _pieces(passages: pa.StructArray, width: int) -> Iterator[tuple[int, int]]:
    """Yield word ranges of search patterns that cover the same words as the confirmed passages.

    Overlapping passages with the same ``echoes`` hash always occur together, so they are merged.
    They are then split into patterns at least a window long, so any extra match is also a repeat.
    """
    repeat_hashes, starts, stops = (
        field.to_numpy() for field in passages.sort().flatten()
    )
    # Offset each hash group past the previous one so a single running maximum covers all groups.
    group_offsets = np.unique(repeat_hashes, return_inverse=True)[1] * (
        int(stops.max()) + 1
    )
    max_stops = np.maximum.accumulate(stops + group_offsets)
    is_last = np.append((starts + group_offsets)[1:] >= max_stops[:-1], True)
    span_starts = starts[np.roll(is_last, 1)].tolist()
    span_ends = (max_stops - group_offsets)[is_last].tolist()
    for span_start, span_end in zip(span_starts, span_ends, strict=True):
        for start in range(span_start, span_end, _PIECE_WINDOWS * width):
            yield min(start, span_end - width), min(
                start + _PIECE_WINDOWS * width, span_end
            )


def _remove_matches(
    texts: Sequence[bytes], pattern_ranges: Iterable[tuple[int, int]]
) -> Iterator[tuple]:
    """Remove all Aho-Corasick matches of the patterns, and yield the output columns for each text."""
    # Prefix each word with one space, and end each text with a newline, which no pattern contains.
    normalised = [
        b" ".join([b"", *text.split(), b"\n"]).decode("latin-1") for text in texts
    ]
    doc_ends = np.cumsum([line.count(" ") - 1 for line in normalised])
    shard_text = "".join(normalised)
    space_offsets = np.flatnonzero(
        np.frombuffer(shard_text.encode("latin-1"), np.uint8) == ord(" ")
    )
    word_space_indices = np.delete(
        np.arange(len(space_offsets)), doc_ends + np.arange(len(texts))
    )
    leading_spaces = space_offsets[word_space_indices]
    trailing_spaces = space_offsets[word_space_indices + 1]

    coverage_deltas = np.zeros(len(leading_spaces) + 1, np.int32)
    for batch in batched(pattern_ranges, _PIECES_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for start, stop in batch:
            automaton.add_word(
                shard_text[leading_spaces[start] : trailing_spaces[stop - 1] + 1],
                stop - start,
            )
        automaton.make_automaton()
        for matches in batched(automaton.iter(shard_text), 1 << 16):
            end_offsets, word_counts = np.array(matches).T
            stops = trailing_spaces.searchsorted(end_offsets) + 1
            np.add.at(coverage_deltas, stops - word_counts, 1)
            np.add.at(coverage_deltas, stops, -1)
    is_removed = coverage_deltas.cumsum()[:-1] > 0
    return map(_remove_marked_words, texts, np.split(is_removed, doc_ends[:-1]))


def _remove_marked_words(
    text: bytes, is_removed: np.ndarray
) -> tuple[int, int, list[tuple[int, int]], str]:
    """Remove the marked words and their trailing whitespace."""
    ranges = []
    if is_removed.any():
        boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        ranges = list(batched(boundaries.tolist(), 2))
        codes = np.frombuffer(b" " + text, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
        text = b"".join(
            text[start:stop]
            for start, stop in batched([0, *offsets[boundaries], len(text)], 2)
        )
    return len(is_removed), int(is_removed.sum()), ranges, text.decode(errors="replace")


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
