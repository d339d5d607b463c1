"""Batch tokenization with byte-level BPE vocabularies."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from quotacast.llm.text_blocks import TextBlock, split_bytes, counts_to_offsets

# Byte-level pre-tokenizer regex, applied before BPE merges. Consuming whitespace 64 characters at a
# time gives the same matches and avoids a stack overflow on very long whitespace runs.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|(?:\s{64}(?=\s\s))*+\s+(?!\S)|\s"

# Bytes that map to their own code point in a vocabulary file. The rest are mapped in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Special token strings in the input are encoded as special tokens."""

    ids: dict[bytes, int]
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        spec = json.loads(Path(path).read_text("utf-8"))
        ids = spec["model"]["vocab"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not spec["normalizer"]
        )
        if (
            not is_plain_byte_level
            or pre_tokenizer["add_prefix_space"]
            or spec["model"].get("type", "BPE") != "BPE"
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        merged_ids = [
            ids["".join(pair.split(" ") if isinstance(pair, str) else pair)]
            for pair in spec["model"]["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(f"The ids in {path} are not in the order of its merges.")
        unprintable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        byte_by_char = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(unprintable_bytes)
        }
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        return cls(
            {
                bytes(map(byte_by_char.get, token)): i
                for token, i in ids.items()
                if token not in special_ids
            },
            special_ids,
        )


class Encoder:
    """Produces the same ids as ``tokenizers``, several times faster, by encoding each distinct word once."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ids,
            special_tokens=vocabulary.special_ids,
        )
        id_by_token = vocabulary.ids | {
            token.encode(): i for token, i in vocabulary.special_ids.items()
        }
        self._token_bytes = np.zeros(max(id_by_token.values()) + 1, np.int32)
        self._token_bytes[list(id_by_token.values())] = [
            len(token) for token in id_by_token
        ]

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        boundaries = _find_word_boundaries(texts)
        words = split_bytes(texts.data, boundaries).dictionary_encode()
        ids = self._encode_each(TextBlock.of(words.dictionary)).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def _encode_each(self, words: TextBlock) -> pa.LargeListArray:
        # Batch adjacent words separated by a safe split point into one call, then use token lengths to regroup ids by word.
        batch_offsets = words.offsets[
            np.append(~_find_safe_split_points(words.data), True)[words.offsets]
        ]
        batches = split_bytes(words.data, batch_offsets).to_numpy(zero_copy_only=False)
        encoded = (
            self._encoding.encode_to_numpy(batch.decode(), allowed_special="all")
            for batch in batches
        )
        ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), words.offsets),
            ids,
        )


def _find_word_boundaries(texts: TextBlock) -> np.ndarray:
    is_boundary = np.append(_find_safe_split_points(texts.data), True)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-tokenizer split points: spaces that follow a non-whitespace character.

    Only visible ASCII and two-byte characters above U+00BF are detected as non-whitespace.
    """
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x80)
    after_visible[2:] |= data[:-2] >= 0xC3
    return after_visible & (data == 0x20)
