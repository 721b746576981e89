"""Language-agnostic, document-level features of writing style."""

import string

import numpy as np
import pyarrow as pa

from riskflow.llm.arrays import find_run_starts, to_utf8_buffer
from riskflow.llm.words import shingles, hash_whitespace_tokens

# Each punctuation mark has its own class. Two extra classes cover the remaining control bytes and non-ASCII bytes.
BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
CLASS_COUNT = len(BYTE_CLASSES) + 2
BYTE_TO_CLASS = bytes(
    next(
        (index for index, chars in enumerate(BYTE_CLASSES) if chr(byte) in chars),
        len(BYTE_CLASSES) + byte // 128,
    )
    for byte in range(256)
)
SYMBOL_CLASS_INDICES = [
    BYTE_CLASSES.index(char) for char in string.punctuation if char not in ".,'\"-()"
]
REPETITION_NGRAM_SIZES = (1, 2, 3, 5)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class counts per word, repetition rates and length features."""
    data, byte_offsets = to_utf8_buffer(texts)
    word_hashes, word_offsets = hash_whitespace_tokens(texts)
    byte_counts = np.maximum(np.diff(byte_offsets), 1)
    word_counts = np.maximum(np.diff(word_offsets), 1)
    bin_indices = np.repeat(CLASS_COUNT * np.arange(len(texts)), np.diff(byte_offsets))
    bin_indices += np.frombuffer(data.tobytes().translate(BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(bin_indices, minlength=CLASS_COUNT * len(texts)).reshape(
        -1, CLASS_COUNT
    )
    char_counts = np.column_stack(
        [class_counts, class_counts[:, SYMBOL_CLASS_INDICES].sum(axis=1)]
    )
    uppercase_ratio = class_counts[:, 1] / np.maximum(
        class_counts[:, 0] + class_counts[:, 1], 1
    )

    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    is_adjacent_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    repeat_counts = [
        np.bincount(text_indices[1:][is_adjacent_repeat], minlength=len(texts))
    ]
    repeat_counts += [
        _count_repeated_shingles(word_hashes, text_indices, size, len(texts))
        for size in REPETITION_NGRAM_SIZES
    ]
    rates = np.column_stack(
        [
            np.log1p(
                np.column_stack([char_counts, *repeat_counts]) / word_counts[:, None]
            ),
            uppercase_ratio,
        ]
    )
    # Square-root terms let a model be most sensitive to either the low or the high end of each rate.
    return np.column_stack(
        [
            rates,
            np.sqrt(rates),
            1 / word_counts,
            1 / np.sqrt(word_counts),
            1 / np.sqrt(byte_counts),
        ]
    )


def _count_repeated_shingles(
    word_hashes: np.ndarray, text_indices: np.ndarray, shingle_size: int, num_texts: int
) -> np.ndarray:
    """Count the duplicate shingles in each text, excluding first occurrences."""
    hashes = shingles(word_hashes, shingle_size)
    start_text_indices = text_indices[: len(hashes)]
    keys = np.sort(
        (start_text_indices << 40 | (hashes >> 24).view(np.int64))[
            start_text_indices == text_indices[shingle_size - 1 :]
        ]
    )
    return np.bincount(
        np.delete(keys, find_run_starts(keys)) >> 40, minlength=num_texts
    )
