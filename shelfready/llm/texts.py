"""Helpers for applying NumPy code to corpus texts and splitting them into words and n-grams."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfready.llm.arrays import (
    to_object_array,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

BATCH_BYTES = 2 << 20


def sanitize_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.StringArray], Sequence[pa.Array | np.ndarray]],
    schema: str,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``passthrough_cols`` plus the ``schema`` columns computed by ``batch_fn``.

    ``batch_fn`` receives whole texts, ``batch_bytes`` at a time, so task memory depends on the
    longest text rather than the partition size. Each task has its own copy of ``batch_fn``.
    """
    result_schema = StructType.fromDDL(schema)
    names = result_schema.fieldNames()
    types = [to_arrow_type(field.dataType) for field in result_schema]

    def process_batches(batches):
        for batch in split_text_batches(batches, batch_bytes):
            columns = batch_fn(batch["text"].cast(pa.string()))
            columns = [
                pa.array(values).cast(dtype) for values, dtype in zip(columns, types)
            ]
            yield pa.record_batch([batch["carried"], *columns], ["carried", *names])

    input_df = docs.select(
        F.struct(*passthrough_cols).alias("carried"), sanitize_text()
    )
    result_df = input_df.mapInArrow(
        process_batches, StructType([input_df.schema["carried"], *result_schema])
    )
    return result_df.select("carried.*", *names)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order, each with its ``vocabulary`` index and source row."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def totals(self, weights: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``weights``, one per vocabulary entry, over the words of each text."""
        return np.bincount(self.rows, np.asarray(weights)[self.codes], self.n_texts)

    def feature_counts(
        self, vocab_indices: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sparse (text index, feature, count) arrays, sorted by text and feature.

        ``features`` are small integer ids. ``vocab_indices`` gives the vocabulary entry of each
        and must be in ascending order.
        """
        sizes = np.bincount(vocab_indices, minlength=len(self.vocabulary))
        feature_indices = concat_ranges(
            lengths_to_offsets(sizes)[self.codes], sizes[self.codes]
        )
        n_features = int(features.max(initial=0)) + 1
        # 32-bit keys sort twice as fast.
        dtype = np.int32 if n_features * self.n_texts < 1 << 31 else np.int64
        keys = np.repeat((self.rows * n_features).astype(dtype), sizes[self.codes])
        keys, counts = np.unique(
            keys + features.astype(dtype)[feature_indices], return_counts=True
        )
        return *np.divmod(keys, n_features), counts


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    rows = np.repeat(np.arange(len(texts)), word_lists.value_lengths())
    encoded = words.filter(is_nonempty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), rows[is_nonempty], len(texts)
    )


def normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Lowercase words and remove everything except letters and combining marks."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")


def character_ngrams(
    words: pa.StringArray, sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the word indices and 64-bit hashes of all n-grams, in word order.

    Words are padded with a space on each side to mark their boundaries. Empty words have no n-grams.
    """
    padded = f" {'  '.join(to_object_array(words))} " if len(words) else ""
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = np.repeat(np.arange(len(words)), lengths + 2)
    is_nonempty = np.repeat(lengths > 0, lengths + 2)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, sizes.stop):
        hashes = mix64(hashes[:-1] + code_points[size - 1 :])
        if size in sizes:
            start_word_indices = word_indices[: len(hashes)]
            is_valid = (start_word_indices == word_indices[size - 1 :]) & is_nonempty[
                : len(hashes)
            ]
            yield start_word_indices[is_valid], hashes[is_valid]
