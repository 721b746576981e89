"""Simple-8b word-aligned encoding of token ids, with escapes and independently decodable blocks.

The low 4 bits of a 64-bit word are a selector for the count and bit width of the symbols in the other 60. Each id is
encoded as the symbol id + 1. Ids too large for 15 bits would reduce the number of symbols per word, so they are encoded
as symbol 0 and stored in a separate escape list.

Each block of ``IDS_PER_BLOCK`` ids starts a new word, and its word and escape offsets are recorded. Blocks can therefore
be decoded independently, and packing is vectorized across blocks.
"""

from typing import NamedTuple

import numpy as np

from riskflow.llm.arrays import lengths_to_offsets

# Symbols per word and bits per symbol, by selector (Anh and Moffat, "Index compression using 64-bit words", 2010).
SYMBOL_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
SELECTOR_BITS = 4
FIRST_ESCAPED_ID = (1 << 15) - 1
IDS_PER_BLOCK = 1024


class PackedIds(NamedTuple):
    """Packed token ids. ``word_offsets`` and ``escape_offsets`` hold each block's start, followed by the total length."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Pack unsigned 32-bit ids, greedily filling each word without crossing a block boundary."""
    is_escaped = ids >= FIRST_ESCAPED_ID
    symbols = np.where(is_escaped, 0, ids + 1).astype(np.uint32, copy=False)
    best_selectors = _choose_selectors(symbols)
    block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    is_word_start = np.zeros(len(ids), bool)
    cursors = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SYMBOL_COUNTS[best_selectors[cursors]]
        cursors, block_ends = (
            cursors[cursors < block_ends],
            block_ends[cursors < block_ends],
        )

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = np.empty(len(word_starts), np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        group_words = np.full(len(word_indices), selector, np.uint64)
        group_starts = word_starts[word_indices]
        for slot, shift in enumerate(_get_bit_shifts(selector)):
            group_words |= symbols[slot:].take(group_starts).astype(np.uint64) << shift
        words[word_indices] = group_words
    escape_indices = np.flatnonzero(is_escaped)
    return PackedIds(
        words,
        ids[escape_indices],
        np.searchsorted(word_starts, block_offsets),
        np.searchsorted(escape_indices, block_offsets),
    )


def unpack(
    packed: PackedIds, start_block: int = 0, end_block: int | None = None
) -> np.ndarray:
    """Decode the ids in blocks ``[start_block, end_block)``. Defaults to all blocks."""
    end_block = len(packed.word_offsets) - 1 if end_block is None else end_block
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[end_block]
    ]
    selectors = words.astype(np.uint8) & (1 << SELECTOR_BITS) - 1
    word_starts = lengths_to_offsets(SYMBOL_COUNTS[selectors])
    symbols = np.zeros(word_starts[-1], np.uint32)
    for selector, word_indices in _group_by_selector(selectors):
        group_words = words[word_indices]
        group_starts = word_starts[word_indices]
        for slot, shift in enumerate(_get_bit_shifts(selector)):
            symbols[slot:][group_starts] = (
                group_words >> shift & (1 << int(BIT_WIDTHS[selector])) - 1
            ).astype(np.uint32)
    ids = symbols - 1
    ids[symbols == 0] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[end_block]
    ]
    return ids


def _get_bit_shifts(selector: int) -> list[int]:
    width = int(BIT_WIDTHS[selector])
    return [
        SELECTOR_BITS + slot * width
        for slot in range(SYMBOL_COUNTS[selector] if width else 0)
    ]


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    distinct_selectors = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in distinct_selectors
    ]


def _choose_selectors(symbols: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most symbols without crossing a block boundary."""
    best_selectors = np.full(len(symbols), len(SYMBOL_COUNTS) - 1, np.uint8)
    # The bitwise OR of the window at each position has the width of its largest symbol. Windows grow with each selector.
    window_bits = symbols.astype(np.uint16)
    window_size = 1
    remaining_in_block = np.resize(
        np.arange(IDS_PER_BLOCK, 0, -1, dtype=np.uint16), len(symbols)
    )
    for count, width in zip(
        SYMBOL_COUNTS[-2::-1].tolist(), BIT_WIDTHS[-2::-1].tolist()
    ):
        window_bits = (
            window_bits[: window_size - count] | window_bits[count - window_size :]
        )
        window_size = count
        fits = (window_bits < 1 << min(width, 15)) & (
            remaining_in_block[: len(window_bits)] >= count
        )
        if not fits.any():
            break
        best_selectors[: len(fits)] -= fits
    return best_selectors
