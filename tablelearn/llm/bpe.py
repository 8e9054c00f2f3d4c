"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Each task pre-tokenizes a chunk of documents and runs BPE over the distinct pre-tokens, stored as a
single linked list of bytes. Candidate pairs are queued in one bucket per rank, and a hierarchical
bitmap locates the lowest non-empty bucket. All pairs in a bucket merge in one vectorized step, so
the cost is near linear in the input size even if a single pre-token has millions of bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tablelearn.llm.batches import as_strings, with_computed_columns

# Standard byte-level pre-tokenization: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex module recognizes them, but tiktoken
# splits them like punctuation, and our token ids must match tiktoken's.
_RECENT_UNICODE_LETTERS = (
    "[՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢"
    "꟱꭬꭭\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479]"
)

# Sentinel for a missing rank or token.
_NONE_SENTINEL = np.iinfo(np.int32).max
_CHUNK_BYTES = 8 << 20
_IDS = "token_ids array<int>"
_DECODED = "decoded binary"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def with_token_ids(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` in order, without special tokens.

    A match that is in the vocabulary becomes a single token. Otherwise the lowest-ranked adjacent
    pair merges first, with ties going to the leftmost. Null or empty text yields no ids. Encoding
    needs no shuffle, duplicate rows are preserved, and empty input gives an empty result.
    """
    encode = _make_encoder(ranks, pattern)
    return with_computed_columns(
        docs, [text], _IDS, lambda texts: [encode(texts)], _CHUNK_BYTES
    )


def with_decoded(
    df: DataFrame, ranks: Mapping[bytes, int], token_ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded`` by decoding the token ids to bytes.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    decode = _make_decoder(ranks)
    return with_computed_columns(
        df, [token_ids], _DECODED, lambda id_lists: [decode(id_lists)]
    )


def with_round_trip(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
) -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded` in a single Python worker."""
    encode = _make_encoder(ranks, pattern)
    decode = _make_decoder(ranks)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        id_lists = encode(texts)
        return [id_lists, decode(id_lists)]

    return with_computed_columns(
        docs, [text], f"{_IDS}, {_DECODED}", encode_and_decode, _CHUNK_BYTES
    )


def _make_encoder(
    ranks: Mapping[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.Array]:
    merge_table = MergeTable(ranks)
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("the split pattern must not have capturing groups")

    def pretokenize(text: str, has_recent_letter: bool) -> list[str]:
        if not has_recent_letter:
            return splitter.findall(text, concurrent=False)
        matches = splitter.finditer(regex.sub(_RECENT_UNICODE_LETTERS, "\ufffd", text))
        return [text[match.start() : match.end()] for match in matches]

    def encode(texts: pa.Array) -> pa.Array:
        piece_to_index: dict[str, int] = defaultdict(count().__next__)
        piece_indices, offsets = array("i"), [0]
        has_recent_letters = pc.match_substring_regex(
            texts.cast(pa.string()), _RECENT_UNICODE_LETTERS
        ).to_pylist()
        for pieces in map(pretokenize, as_strings(texts), has_recent_letters):
            piece_indices.extend(map(piece_to_index.__getitem__, pieces))
            offsets.append(len(piece_indices))
        encoded = merge_table.encode([piece.encode() for piece in piece_to_index]).take(
            np.asarray(piece_indices)
        )
        return pa.ListArray.from_arrays(encoded.offsets.take(offsets), encoded.values)

    return encode


def _make_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        pieces = tokens.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        offsets = np.append(0, id_lists.value_lengths().fill_null(0)).cumsum()
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")

    return decode


class RankQueue:
    """A bucket queue of positions by rank, with a 64-way bitmap tree marking non-empty buckets."""

    def __init__(self, ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping positions without a rank."""
        order = (ranks != _NONE_SENTINEL).nonzero()[0]
        if not len(order):
            return
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(ranks)]):
            self._bucket(ranks.item(start)).append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, using find-first-set per level."""
        rank = 0
        for level in reversed(self._levels):
            rank = rank * 64 + (level[rank] & -level[rank]).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _bucket(self, rank: int) -> list[np.ndarray]:
        if rank not in self._buckets:
            self._buckets[rank], index = [], rank
            for level in self._levels:
                index, bit = divmod(index, 64)
                level[index] |= 1 << bit
        return self._buckets[rank]


class MergeTable:
    """A BPE vocabulary with a lookup from each mergeable token pair to its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.size = max(ranks.values()) + 1
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        keys, pair_ranks = zip(
            *pairs, (_NONE_SENTINEL << 32 | _NONE_SENTINEL, _NONE_SENTINEL), strict=True
        )
        self._pair_keys = np.array(keys, np.int64)
        self._pair_ranks = np.array(pair_ranks, np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``_NONE_SENTINEL`` if it has none."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NONE_SENTINEL
        )

    def encode(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        piece_ids = np.array(
            [self._ranks.get(piece, _NONE_SENTINEL) for piece in pieces], np.int32
        )
        # An in-vocabulary piece needs only a one-byte placeholder. Sentinels separate the pieces.
        segments = [b"." if piece in self._ranks else piece for piece in pieces]
        tokens = self._byte_ids[
            np.frombuffer(b" ".join([b"", *segments, b""]), np.uint8)
        ]
        boundaries = np.cumsum([0, *(len(segment) + 1 for segment in segments)])
        tokens[boundaries[:-1][piece_ids != _NONE_SENTINEL] + 1] = piece_ids[
            piece_ids != _NONE_SENTINEL
        ]
        tokens[boundaries] = _NONE_SENTINEL
        _TokenLinkedList(self, tokens).merge_all()
        is_token = tokens != _NONE_SENTINEL
        return pa.ListArray.from_arrays(
            is_token.cumsum(dtype=np.int32)[boundaries], tokens[is_token]
        )


class _TokenLinkedList:
    """An array-backed doubly linked list of tokens. Merging a pair clears its second node."""

    def __init__(self, merges: MergeTable, tokens: np.ndarray) -> None:
        self.merges, self.tokens = merges, tokens
        positions = np.arange(len(tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        # Rank of the pair starting at each position. A queue entry with a different rank is stale.
        self.ranks = merges.rank_of(tokens, np.roll(tokens, -1))
        self.queue = RankQueue(merges.size)
        self.queue.push(self.ranks, positions)

    def merge_all(self) -> None:
        while self.queue:
            rank, positions = self.queue.pop()
            positions = positions[self.ranks[positions] == rank]
            if len(positions):
                positions.sort()
                self._merge(rank, self._without_overlaps(positions))
                pending = positions[self.ranks[positions] == rank]
                self.queue.push(self.ranks[pending], pending)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each overlapping run (as in ``aaaa``), starting at the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge as if from left to right, and stop after a merge that forms a lower-ranked pair."""
        second_positions = self.after[positions]
        left_positions = self.before[positions]
        right_positions = self.after[second_positions]
        left_tokens = self.tokens[left_positions]
        merged = np.full(len(positions), rank, np.int32)
        adjacent = (right_positions[:-1] == positions[1:]).nonzero()[0]
        left_positions[adjacent + 1], left_tokens[adjacent + 1] = (
            positions[adjacent],
            rank,
        )
        left_ranks = self.merges.rank_of(left_tokens, merged)
        right_ranks = self.merges.rank_of(merged, self.tokens[right_positions])
        lower_ranked = (np.minimum(left_ranks, right_ranks) < rank).nonzero()[0]
        if len(lower_ranked) and lower_ranked[0] + 1 < len(positions):
            self._merge(rank, positions[: lower_ranked[0] + 1])
            return
        (
            self.tokens[positions],
            self.tokens[second_positions],
            self.ranks[second_positions],
        ) = (rank, _NONE_SENTINEL, _NONE_SENTINEL)
        self.after[positions], self.before[right_positions] = right_positions, positions
        self.ranks[positions] = right_ranks
        self.ranks[left_positions] = left_ranks
        self.queue.push(
            np.concatenate([left_ranks, right_ranks]),
            np.concatenate([left_positions, positions]),
        )
