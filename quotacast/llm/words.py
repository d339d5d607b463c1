"""Word tokenization and hashing for blocks of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from quotacast.llm.text_blocks import (
    TextBlock,
    split_bytes,
    counts_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Words up to this many bytes use a vectorized hash, eight bytes per step; longer words are hashed individually.
_LONG_WORD_BYTES = 64


class Words(NamedTuple):
    """Words stored as byte spans of ``data``. Text ``i`` has the word indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock, separators: bytes) -> Words:
        """Tokenize ``texts`` on the ASCII ``separators``, lowercasing A-Z."""
        data = texts.data.tobytes().lower()
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & is_boundary[1:])
        return cls(
            data,
            starts,
            inclusive_ends + 1 - starts,
            np.searchsorted(starts, texts.offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        masks = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
        hashes = self.lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = np.flatnonzero(self.lengths > offset) if offset else slice(None)
            next_bytes = (
                uint64_view[self.starts[remaining] + offset]
                & masks[np.minimum(self.lengths[remaining] - offset, 8)]
            )
            hashes[remaining] = mix64(hashes[remaining] + next_bytes)
        for word_index in np.flatnonzero(self.lengths > _LONG_WORD_BYTES):
            start = self.starts[word_index]
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[word_index]]
            )
        return hashes

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        lengths = self.lengths[indices]
        return split_bytes(
            np.frombuffer(self.data, np.uint8)[
                concat_ranges(self.starts[indices], lengths)
            ],
            counts_to_offsets(lengths),
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
