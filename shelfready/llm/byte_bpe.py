"""Byte-level BPE encoding and decoding with a given vocabulary.

A regex splits each text into pre-tokens, and a minimal perfect hash finds those already in the
vocabulary. The rest start as linked lists of bytes, with adjacent pairs merged in rank order using
a heap. Neither encoding nor decoding needs a shuffle, and only the vocabulary is sent to the tasks.
"""

import base64
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.llm.arrays import to_list_array, to_object_array, lengths_to_offsets
from shelfready.llm.perfect_hash import PerfectHash
from shelfready.llm.pieces import PieceCache, to_token_id_array, concat_lists_by_group
from shelfready.llm.texts import map_texts

# GPT-2 style pre-tokenization: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0, the version tiktoken uses for pre-tokenization.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_POST_UNICODE_16_RANGES}]"
)
_UNICODE_16_PATTERN = regex.sub(
    r"\\p\{[LN]\}", rf"[\g<0>--{_POST_UNICODE_16_CLASS}]", SPLIT_PATTERN
)


def pre_tokenize(texts: pa.StringArray) -> list[list[str]]:
    """Split each text into ``SPLIT_PATTERN`` matches, using Unicode 16.0 letters and numbers.

    Newer characters count as other symbols. Only texts that contain them use the slower pattern.
    """
    patterns = regex.compile(SPLIT_PATTERN), regex.compile(
        _UNICODE_16_PATTERN, regex.VERSION1
    )
    has_newer_chars = (
        pc.match_substring_regex(texts, _POST_UNICODE_16_CLASS)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return [
        patterns[use_fallback].findall(text)
        for text, use_fallback in zip(to_object_array(texts), has_newer_chars)
    ]


class Vocabulary:
    """Byte-string tokens ordered by rank, which is also the token id. Must cover all 256 bytes."""

    def __init__(self, tokens: Sequence[bytes]):
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tokens = pa.array(tokens, pa.binary())
        self._whole_tokens = PerfectHash(self._tokens)
        self._ranks = {token: rank for rank, token in enumerate(tokens)}

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if set(tokens) != set(range(len(tokens))):
            raise ValueError(f"the ranks in {path} do not count up from 0")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokenized = pre_tokenize(texts)
        pre_tokens = pa.array(chain.from_iterable(pre_tokenized), pa.binary())
        ids = self._whole_tokens.find(pre_tokens)
        needs_merge = ids < 0
        lookup_ids = to_list_array(ids, np.ones_like(ids))
        merged_ids = to_token_id_array(
            [
                self._merge(pre_token)
                for pre_token in to_object_array(pre_tokens.filter(needs_merge))
            ]
        )
        order = np.where(
            needs_merge, len(ids) + np.cumsum(needs_merge) - 1, np.arange(len(ids))
        )
        encoded = pa.concat_arrays([lookup_ids, merged_ids]).take(order)
        return concat_lists_by_group(
            encoded, lengths_to_offsets([len(parts) for parts in pre_tokenized])
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if the list is null or has an invalid id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        joined = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0)), b""
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def _merge(self, data: bytes) -> list[int]:
        """Merge adjacent tokens in O(n log n), lowest rank first and leftmost on ties.

        Tokens are identified by start offset and linked through ``next_start`` and ``prev_start``.
        A heap entry is stale if either of its tokens has been merged since it was pushed.
        """
        get_rank, size = self._ranks.get, len(data)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if middle is None or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, None, start
            if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(data[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(data[start : next_start[start]]))
            start = next_start[start]
        return ids


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row; null or empty text produces no ids.

    There are no special tokens. ``with_decoded`` adds a ``decoded`` column of the decoded bytes,
    so the round trip can be checked in the same pass. Empty input produces empty output.
    """
    cache = PieceCache(vocabulary.encode)

    def encode_batch(texts):
        ids = cache(texts)
        return (ids, vocabulary.decode(ids)) if with_decoded else (ids,)

    schema = "token_ids array<int>" + (", decoded binary" if with_decoded else "")
    return map_texts(docs, encode_batch, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into the ``decoded`` column.

    The column is binary because a token sequence may end mid-character. The result is null if the
    list is null or contains a null or unknown id.
    """

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded_df.withColumn("decoded", decode_batch("token_ids"))
