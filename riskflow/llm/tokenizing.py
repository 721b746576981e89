"""Encode texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from riskflow.llm.arrays import to_utf8_buffer

MEMO_BYTES = 48 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    A byte-level tokenizer never merges across the boundaries found by its pre-tokenizer regex. Texts are split at
    positions guaranteed to be such boundaries, and only pieces missing from a size-bounded cache are tokenized. For
    other tokenizers, texts are not split.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        uses_byte_level_regex = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        self._can_cut = (
            uses_byte_level_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_utf8_buffer(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        pieces = pa.Array.from_buffers(
            pa.large_string(),
            len(split_offsets) - 1,
            [None, pa.py_buffer(split_offsets), pa.py_buffer(data)],
        )
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            is_visible = data - ord("!") <= ord("~") - ord("!")
            is_alphanumeric = ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
            is_boundary[1:-1] |= (
                is_alphanumeric[:-1] & (is_visible & ~is_alphanumeric)[1:]
            )
            is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        # Probing the input pieces with the cached ones builds a much smaller hash table than the reverse.
        input_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        ids = [
            self._tokenizer.encode(piece, add_special_tokens=False).ids
            for piece in cache_misses.to_pylist()
        ]
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, self._ids.type)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )
