"""Byte-level BPE encoding and decoding with a given rank table.

Encoding applies merges to a whole corpus shard rather than word by word. The shard's distinct words are stored in one
linked list of tokens, and an inverted index maps each mergeable pair to its positions. Merges are applied in rank
order, each to all of its positions at once, and only the adjacent pairs are reindexed.
Words are tokenized independently, so each task shards its own partition and no shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Mapping
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tonemill.llm.batches import (
    Columns,
    with_batch_columns,
    sizes_to_offsets,
    byte_view,
    lookup_sorted,
    ranges,
    segment_sums,
)
from tonemill.llm.columns import sanitize_text

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 2_000_000
SHARD_BYTES = 7 << 20


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the two parts joined by a token's final merge, or more parts if merging never produces the token."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, MAX_TOKENS), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank == MAX_TOKENS:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Vocabulary:
    """BPE tokens and their merge pairs, indexed by rank (also the token id). Serialized to every task."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        id_to_token = {rank: token for token, rank in ranks.items()}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("every single byte needs a rank")
        if (
            len(id_to_token) < len(ranks)
            or min(id_to_token) < 0
            or max(id_to_token) >= MAX_TOKENS
        ):
            raise ValueError(
                f"ranks must be different numbers from 0 to {MAX_TOKENS - 1}"
            )
        self.pattern = pattern
        self.no_token = max(id_to_token) + 1
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self.no_token + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self.parts = np.full((self.no_token, 2), -1)
        for rank, token in id_to_token.items():
            if len(parts := _last_merge(token, ranks)) == 2:
                if any(len(part) > 1 and ranks[part] > rank for part in parts):
                    raise ValueError(
                        f"the ranks are no order of merges: {token!r} comes before one of its parts"
                    )
                self.parts[rank] = ranks[parts[0]], ranks[parts[1]]
        merged_ids = np.flatnonzero(self.parts[:, 0] >= 0)
        self._pairs, order = np.unique(
            self._pair_keys(*self.parts[merged_ids].T), return_index=True
        )
        self._pair_ranks = merged_ids[order].astype(np.int32)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a `.tiktoken` file on the driver. Each line contains a Base64-encoded token and its rank."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self.no_token + 1) + right

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token each pair merges into, or -1 if the pair is not mergeable."""
        return lookup_sorted(
            self._pairs, self._pair_ranks, self._pair_keys(left, right), -1
        )


class _PairIndex:
    """Inverted index from merge rank to pair positions. Entries may be stale by the time they are popped."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(ranks != np.concatenate([[-1], ranks[:-1]]))
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:stop])

    def take_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._positions.pop(rank))


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Select every other pair, left to right, in each run of identical tokens so that merges do not overlap."""
    positions, indices = np.sort(positions), np.arange(len(positions))
    is_run_start = np.concatenate([[True], next_pos[positions[:-1]] != positions[1:]])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def replay_merges(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty byte strings and return the flattened token ids and the offsets of each word."""
    data, offsets = byte_view(words)
    sentinel = len(data)
    no_token = vocabulary.no_token
    ids = np.append(vocabulary.byte_ids[data], np.int32(no_token))
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = next_pos[sentinel] = sentinel

    # A word in the vocabulary is encoded as a single token, even if no merge produces it.
    word_ids = pc.index_in(words, vocabulary.tokens).fill_null(no_token).to_numpy()
    ids[:sentinel][np.repeat(word_ids != no_token, np.diff(offsets))] = no_token
    ids[offsets[:-1][word_ids != no_token]] = word_ids[word_ids != no_token]

    index = _PairIndex()
    index.add(
        np.arange(sentinel + 1, dtype=np.int32),
        vocabulary.merge_ranks(ids, ids[next_pos]),
    )
    while index:
        rank, positions = index.take_lowest()
        left, right = vocabulary.parts[rank].tolist()
        positions = positions[
            (ids[positions] == left) & (ids[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _select_non_overlapping(positions, next_pos)
        right_positions = next_pos[positions]
        ids[positions], ids[right_positions] = rank, no_token
        next_pos[positions] = successors = next_pos[right_positions]
        prev_pos[successors] = positions
        predecessors = prev_pos[positions]
        affected = np.concatenate([positions, predecessors[ids[predecessors] != rank]])
        index.add(
            affected, vocabulary.merge_ranks(ids[affected], ids[next_pos[affected]])
        )
    return ids[ids != no_token], sizes_to_offsets(ids != no_token)[offsets]


def encode_shard(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts and return the flattened token ids and the offsets of each text."""
    pretokenize = regex.compile(vocabulary.pattern).findall
    word_to_index = defaultdict(count().__next__)
    word_indices, text_offsets = array("i"), [0]
    for text in texts:
        word_indices.extend(map(word_to_index.__getitem__, pretokenize(text.as_py())))
        text_offsets.append(len(word_indices))
    ids, word_offsets = replay_merges(
        pa.array(list(word_to_index), pa.binary()), vocabulary
    )
    ids_per_word = pa.LargeListArray.from_arrays(word_offsets, ids).take(
        np.array(word_indices, np.int32)
    )
    return ids_per_word.values.to_numpy(), ids_per_word.offsets.to_numpy()[text_offsets]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _decode_ids(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.Array:
    tokens = vocabulary.tokens.take(
        np.where((ids >= 0) & (ids < vocabulary.no_token), ids, vocabulary.no_token)
    )
    data, byte_offsets = byte_view(tokens)
    has_unknown_id = (
        segment_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets) > 0
    )
    return pc.if_else(
        has_unknown_id, None, _to_binary_array(data, byte_offsets[offsets])
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full and add `n_tokens` and `token_ids`. Null or empty text produces no tokens.

    Each match of the split pattern is encoded independently, and special tokens are treated as ordinary text. With
    `packed`, the ids are stored as one binary value of little-endian 32-bit integers, the format trainers memory-map.
    With `decoded`, a column of that name holds the decoded bytes, which saves a second pass for round-trip checks.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = encode_shard(texts, vocabulary)
        encoded = (
            _to_binary_array(ids.astype("<u4"), 4 * offsets)
            if packed
            else pa.LargeListArray.from_arrays(offsets, ids)
        )
        columns = {"n_tokens": np.diff(offsets), "token_ids": encoded}
        return (
            {**columns, "decoded": _decode_ids(ids, offsets, vocabulary)}
            if decoded
            else columns
        )

    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}{', decoded binary' if decoded else ''}"
    return with_batch_columns(docs, sanitize_text(), encode_batch, schema, SHARD_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, in either the array or packed format of `encode`, into a binary `decoded` column.

    A null array is treated as empty, and trailing bytes after the last complete packed id are ignored. An array
    containing a null or unknown id decodes to null.
    """
    packed = df.select("token_ids").dtypes[0][1] == "binary"

    def decode_batch(encoded: pa.Array) -> Columns:
        if packed:
            data, byte_offsets = byte_view(encoded)
            sizes = np.diff(byte_offsets) // 4
            ids = data[ranges(byte_offsets[:-1], 4 * sizes)].view("<u4")
        else:
            sizes = pc.list_value_length(encoded).to_numpy()
            ids = encoded.flatten().fill_null(-1).to_numpy()
        return {"decoded": _decode_ids(ids, sizes_to_offsets(sizes), vocabulary)}

    return with_batch_columns(
        df,
        coalesce("token_ids", lit(b"") if packed else F.array()),
        decode_batch,
        "decoded binary",
    )
