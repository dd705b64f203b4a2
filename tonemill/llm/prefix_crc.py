"""Compute the CRC-32 of every word n-gram in a text in a single scan.

A CRC is linear over GF(2): crc(A + B) = shift(crc(A), len(B)) xor crc(B), where the shift feeds len(B) zero bytes
through the register. An n-gram's CRC is therefore the prefix CRC at its end xor the shifted prefix CRC at its start.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tonemill.llm.batches import sizes_to_offsets, byte_view, ranges

_SPACE = ord(" ")
_LANE_BYTES = 128
_DIGIT_BITS = 6

# Translation table: lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_NORMALISED = bytes(
    b if b > 127 or chr(b) in string.ascii_letters + string.digits else _SPACE
    for b in range(256)
)
_NORMALISED = _NORMALISED.lower()

# Lookup table for bytewise CRC updates, indexed by the register's low byte xor the next input byte.
_BYTE_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte])) for byte in range(256)], np.uint32
)


def compute_prefix_crcs(data: np.ndarray) -> np.ndarray:
    """Return the CRC of `data[:n]` at each index n, vectorised over lanes that each start from their own prefix CRC."""
    lanes = np.pad(data, (0, _LANE_BYTES - len(data) % _LANE_BYTES)).reshape(
        -1, _LANE_BYTES
    )
    crcs = np.empty(lanes.shape[::-1], np.uint32)
    crcs[0] = list(
        accumulate(lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0)
    )
    for prev_crcs, column, next_crcs in zip(crcs, lanes.T.copy(), crcs[1:]):
        np.bitwise_xor(
            _BYTE_CRC_TABLE.take(prev_crcs.astype(np.uint8) ^ column),
            prev_crcs >> 8,
            out=next_crcs,
        )
    return crcs.T.ravel()[: len(data) + 1]


def _apply_shifts(
    shift_tables: np.ndarray, table_indices: np.ndarray | int, crcs: np.ndarray
) -> np.ndarray:
    """Shift the CRCs using the selected tables. Each table holds the shifted result for every value of all four bytes."""
    shifted_bytes = (
        shift_tables.take(table_indices * 1024 + 256 * byte + (crcs >> 8 * byte & 255))
        for byte in range(4)
    )
    return np.bitwise_xor.reduce(list(shifted_bytes))


class CrcShiftTables:
    """Shifts CRCs by any byte length, composing one lookup table per value of each base-64 digit of the length."""

    def __init__(self):
        self._tables: list[np.ndarray] = []

    def _table(self, place: int) -> np.ndarray:
        while len(self._tables) <= place:
            identity = (
                np.arange(256, dtype=np.uint32)
                << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
            )
            unit_shift = (
                self._tables[-1][-1]
                if self._tables
                else _BYTE_CRC_TABLE[identity & 255]
                ^ _BYTE_CRC_TABLE[0]
                ^ identity >> 8
            )
            powers = accumulate(
                range(1 << _DIGIT_BITS),
                lambda power, _: _apply_shifts(unit_shift, 0, power),
                initial=identity,
            )
            self._tables.append(np.stack(list(powers)))
        return self._tables[place]

    def __call__(
        self, crcs: np.ndarray, lengths: np.ndarray, place: int = 0
    ) -> np.ndarray:
        shifted = _apply_shifts(
            self._table(place), lengths & (1 << _DIGIT_BITS) - 1, crcs
        )
        if len(remaining := np.flatnonzero(lengths >> _DIGIT_BITS)):
            shifted[remaining] = self(
                shifted[remaining], lengths[remaining] >> _DIGIT_BITS, place + 1
            )
        return shifted


class ScannedTexts:
    """Prefix CRCs at the word boundaries of texts normalised to one space after each word.

    A word is a run of lowercased ASCII letters, digits and non-ASCII characters.
    """

    def __init__(self, texts: pa.Array):
        raw_bytes, offsets = byte_view(texts)
        normalised = np.insert(
            np.frombuffer(raw_bytes.tobytes().translate(_NORMALISED), np.uint8),
            offsets[1:],
            _SPACE,
        )
        in_word = normalised != _SPACE
        prev_in_word = np.roll(in_word, 1)
        starts, ends = np.flatnonzero(in_word != prev_in_word).reshape(-1, 2).T
        self.word_bounds = starts.searchsorted(offsets + np.arange(len(offsets)))
        self._places = sizes_to_offsets(ends - starts + 1)
        crcs = compute_prefix_crcs(normalised[in_word | prev_in_word])
        self._before, self._after = crcs[self._places[:-1]], crcs[self._places[1:] - 1]

    def gram_crcs(
        self, max_n: int, shift: CrcShiftTables
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to `max_n`, yield the CRCs of all word n-grams and each text's offsets into them."""
        for n in range(1, max_n + 1):
            counts = np.maximum(np.diff(self.word_bounds) - n + 1, 0)
            starts = ranges(self.word_bounds[:-1], counts)
            lengths = self._places[starts + n] - self._places[starts] - 1
            yield self._after[starts + n - 1] ^ shift(
                self._before[starts], lengths
            ), sizes_to_offsets(counts)
