"""Cached tokenization: corpora repeat words heavily, so each distinct piece is encoded once."""

import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfready.llm.arrays import to_list_array


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _build_byte_mask(string.ascii_letters.encode())
_VISIBLE = _build_byte_mask(bytes(range(0x21, 0x7F)))
_SPACE = _build_byte_mask(string.whitespace.encode())
_SPACE_OR_PUNCTUATION = _SPACE | _build_byte_mask(b".,")
# U+00C0 to U+00FF share a UTF-8 lead byte. All except U+00D7 and U+00F7 are letters.
_LATIN_LEAD_BYTE = 0xC3
_LATIN_LETTER_CONTINUATION = ~_build_byte_mask(b"\x97\xb7")


class PieceCache:
    """Converts texts to token ids, calling ``encode`` only for uncached pieces.

    Texts are split between a visible character and whitespace, or between a letter and a period
    or comma. This is valid for any tokenizer whose pre-tokens always end at those boundaries. The
    cache is cleared once it exceeds ``max_bytes``, which affects speed but not results.
    """

    def __init__(
        self,
        encode: Callable[[pa.StringArray], pa.ListArray],
        max_bytes: int = 40 << 20,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._clear()

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        pieces, text_starts = _split_into_pieces(texts)
        pieces = pieces.dictionary_encode()
        cache_indices = self._entries(pieces.dictionary)
        return concat_lists_by_group(
            self._ids.take(cache_indices[pieces.indices.to_numpy()]), text_starts
        )

    def _entries(self, pieces: pa.StringArray) -> np.ndarray:
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        positions = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        return cache_indices

    def _clear(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = to_token_id_array([])


def to_token_id_array(id_lists: list[list[int]]) -> pa.ListArray:
    """Convert Python lists of token ids to an Arrow list array."""
    ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
    return to_list_array(ids, np.fromiter(map(len, id_lists), np.int64))


def concat_lists_by_group(
    lists: pa.ListArray, group_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate each group of consecutive lists into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _split_into_pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the pieces of all texts and the index of each text's first piece."""
    texts = pa.concat_arrays([texts])
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])

    positions = 2 + np.flatnonzero(_SPACE_OR_PUNCTUATION[data[2:]])
    prev_bytes = data[positions - 1]
    follows_letter = (
        _LETTER[prev_bytes]
        | (data[positions - 2] == _LATIN_LEAD_BYTE)
        & _LATIN_LETTER_CONTINUATION[prev_bytes]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (
        follows_letter | _VISIBLE[prev_bytes] & _SPACE[data[positions]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return pieces, np.searchsorted(boundaries, offsets)
