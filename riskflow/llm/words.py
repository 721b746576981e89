"""Vectorized 64-bit hashing of words and word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskflow.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    sorted_unique,
    iter_text_chunks,
    to_utf8_buffer,
)

# Translation tables that map word bytes to 1 and delimiters to 0.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the token hashes and the offsets that delimit each text."""
    return _hash_words(pc.ascii_lower(texts), NON_WHITESPACE_TABLE)


def hash_alphanumeric_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_whitespace_tokens``, but tokens are case-folded runs of Unicode letters and digits."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return _hash_words(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7f\pL\pN\pM]", " "),
        ALPHANUMERIC_TABLE,
    )


def shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each sliding window of ``shingle_size`` consecutive words."""
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, shingle_size):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_shingles]
    return mix64(hashes)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, tokenized on whitespace.

    A non-blank text with fewer than ``shingle_size`` words produces a single shingle.
    """
    shingle_sets = []
    for chunk in iter_text_chunks(texts):
        word_hashes, offsets = hash_whitespace_tokens(chunk)
        # Zero-pad each text so that short texts still produce a full shingle.
        hashes = shingles(
            np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0),
            shingle_size,
        )
        word_counts = np.diff(offsets)
        starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(chunk))
        ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        shingle_sets += [
            sorted_unique(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    return shingle_sets


def _hash_words(
    texts: pa.Array, word_byte_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    padded_texts = pc.binary_join_element_wise(
        "", texts.fill_null("").cast(pa.string()), " "
    )
    buffer, text_offsets = to_utf8_buffer(padded_texts)
    data = buffer.tobytes() + b" " * 8
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        remaining_bytes = remaining_bytes.view(np.uint64)
        return mix64(
            mix64(
                uint64_windows[positions] << (64 - 8 * np.minimum(remaining_bytes, 8))
            )
            + remaining_bytes
        )

    hashes = hash_blocks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    hashes[long_word_indices] += np.add.reduceat(
        hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
        lengths_to_offsets(extra_blocks)[:-1],
    )
    return hashes, np.searchsorted(starts, text_offsets)
