"""Vectorised word tokenisation and hashing for arrays of texts, without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup table of word bytes: digits, lowercase ASCII letters and all non-ASCII bytes.
WORD_BYTES = bytes(
    byte >= 0x80 or chr(byte) in string.digits + string.ascii_lowercase
    for byte in range(256)
)
NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
# Scripts that are written without spaces, in which each character counts as a word.
UNSPACED_CHARACTER = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
FIRST_UNSPACED_LEAD_BYTE = 0xE2

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of several texts in one flat array. Text ``i`` has the words ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.BinaryArray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.bounds)


def ascii_words(texts: pa.StringArray) -> Words:
    """Lowercase ASCII letters and split the texts on every non-alphanumeric ASCII character."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    is_word_byte = np.frombuffer(data.tobytes().translate(WORD_BYTES), bool)
    follows_word = np.concatenate([[False], is_word_byte])
    follows_word[offsets] = False
    is_word_start = is_word_byte & ~follows_word[:-1]
    word_data = data[is_word_byte]
    values = from_byte_buffer(
        word_data,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_data)),
    )
    return Words(values, np.searchsorted(np.flatnonzero(is_word_start), offsets))


def unicode_words(texts: pa.StringArray) -> Words:
    """Split the texts into lowercased runs of letters, marks and digits in any script."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_SEPARATOR, " ")
    if to_byte_buffer(texts)[0].max(initial=0) >= FIRST_UNSPACED_LEAD_BYTE:
        texts = pc.replace_substring_regex(texts, UNSPACED_CHARACTER, r" \0 ")
    return ascii_words(texts)


def word_hashes(words: pa.BinaryArray, max_bytes: int | None = None) -> np.ndarray:
    """Return a 64-bit hash of each non-empty word, or of its first ``max_bytes`` bytes."""
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets).clip(max=max_bytes)
    chunk_offsets = sizes_to_offsets((lengths + 7) // 8)
    word_indices = offsets_to_parent_indices(chunk_offsets)
    byte_offsets = 8 * (np.arange(len(word_indices)) - chunk_offsets[word_indices])
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunks = (
        uint64_windows[offsets[word_indices] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    return np.add.reduceat(
        mix64(chunks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA), chunk_offsets[:-1]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    for shift, multiplier in MIX_STEPS:
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def to_byte_buffer(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets, the inverse of ``to_byte_buffer``. The bytes are not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_into_lists(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )
