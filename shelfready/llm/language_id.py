"""Language identification using rank-order profiles of character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most
frequent n-grams. The distance between a text and a language is the out-of-place measure: the sum,
over the text's profile, of each n-gram's rank difference from the language's profile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
)
from shelfready.llm.texts import (
    BATCH_BYTES,
    TokenizedTexts,
    character_ngrams,
    normalize_words,
    map_texts,
    split_words,
    split_text_batches,
    sanitize_text,
)
from shelfready.operators.skew import top_per_group

UNDETERMINED = "und"
NGRAM_SIZES = range(1, 5)
# A higher cardinality means the labels are not languages, and the profiles would not fit in a task.
MAX_LANGUAGES = 2000
# N-grams are ranked per salt first, so a language's final task gets at most this many profiles.
_SALTS_PER_LANGUAGE = 16


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles of all languages, stored as (n-gram hash, language, rank) entries sorted by hash."""

    languages: tuple[str, ...]
    size: int
    ngrams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def identify(
        self, texts: pa.StringArray, text_ngrams: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each text's nearest language and its score, ``1 - distance / max_distance``."""
        ngrams, rows, codes, ranks = _build_text_profiles(
            _normalize_words(texts), text_ngrams
        )
        # A missing n-gram gets the maximum penalty, `size`. Sum how much each match reduces it.
        starts, ends = (
            np.searchsorted(self.ngrams, ngrams, side) for side in ("left", "right")
        )
        n_matches = (ends - starts)[codes]
        entries = concat_ranges(starts[codes], n_matches)
        match_scores = np.maximum(
            self.size - np.abs(self.ranks[entries] - np.repeat(ranks, n_matches)), 0
        )
        n_columns = len(self.languages) + 1
        flat_indices = np.repeat(rows, n_matches) * n_columns + self.owners[entries]
        scores = np.bincount(
            flat_indices, match_scores, len(texts) * n_columns
        ).reshape(-1, n_columns)

        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        best = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        max_distance = self.size * np.maximum(
            np.bincount(rows, minlength=len(texts)), 1
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return labels.take(best), scores[np.arange(len(texts)), best] / max_distance


def train(docs: DataFrame, profile_size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``profile_size`` most frequent n-grams for each ``lang``.

    Rows with a null ``lang`` or no letters in their text are ignored. Counts are pre-aggregated
    before the shuffle, and only the profiles are collected to the driver. Raises ``ValueError`` if
    the profiles have more than ``MAX_LANGUAGES * profile_size`` entries in total.
    """

    def count_ngrams(batches):
        for batch in batches:
            for language in batch["lang"].unique():
                language_batch = batch.filter(pc.equal(batch["lang"], language))
                for chunk in split_text_batches([language_batch], 2 * BATCH_BYTES):
                    words = _normalize_words(chunk["text"])
                    word_counts = np.bincount(words.codes)
                    for word_ids, hashes in _hash_ngrams(words):
                        ngrams = pa.array(hashes).dictionary_encode()
                        counts = np.bincount(
                            ngrams.indices, word_counts[word_ids]
                        ).astype(np.int64)
                        columns = [
                            pa.repeat(language, len(counts)),
                            ngrams.dictionary,
                            counts,
                        ]
                        yield pa.record_batch(columns, ["lang", "ngram", "n"])

    counts = (
        docs.where("lang IS NOT NULL")
        .select("lang", sanitize_text())
        .mapInArrow(count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    order = [F.desc("n"), "ngram"]
    salted_key = F.struct("lang", F.pmod("ngram", _SALTS_PER_LANGUAGE))
    top_per_salt = top_per_group(
        counts.withColumn("lot", salted_key), "lot", order, profile_size, "rank"
    )
    ranked = top_per_group(
        top_per_salt.drop("lot"), "lang", order, profile_size, "rank"
    )
    max_entries = MAX_LANGUAGES * profile_size
    entries = ranked.drop("n").limit(max_entries + 1).toArrow().sort_by("ngram")
    if len(entries) > max_entries:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages, language_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    ngrams = entries["ngram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), profile_size, ngrams, language_ids, ranks)


def identify(
    docs: DataFrame, profiles: LanguageProfiles, text_ngrams: int = 400
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` between 0 and 1 for every row.

    A text's profile holds the ``text_ngrams`` most frequent n-grams of the whole text, with shorter
    n-grams first on ties. Ties between languages are broken alphabetically. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    """
    return map_texts(
        docs,
        lambda texts: profiles.identify(texts, text_ngrams),
        "lang_pred string, score double",
    )


def _normalize_words(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize the texts, merging vocabulary entries that differ only in case or punctuation."""
    words = split_words(texts)
    normalized = normalize_words(words.vocabulary).dictionary_encode()
    return words._replace(
        vocabulary=normalized.dictionary,
        codes=normalized.indices.to_numpy()[words.codes],
    )


def _hash_ngrams(words: TokenizedTexts):
    """Yield vocabulary word ids and n-gram hashes per size, with the size in the top hash bits."""
    by_size = character_ngrams(words.vocabulary, NGRAM_SIZES)
    for size, (word_ids, hashes) in zip(NGRAM_SIZES, by_size):
        yield word_ids, (size << 60 | hashes >> 4).view(np.int64)


def _build_text_profiles(
    words: TokenizedTexts, profile_size: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams, and the text index, n-gram code and rank per profile entry."""
    ngrams, rows, codes, counts = _count_ngrams(words)
    count_radix = counts.max(initial=0) + 1
    code_radix = len(ngrams) + 1
    keys = np.sort(
        (rows.astype(np.int64) * count_radix + count_radix - counts) * code_radix
        + codes
    )
    n_entries = np.bincount(rows)
    keys = keys[
        concat_ranges(
            lengths_to_offsets(n_entries)[:-1], np.minimum(n_entries, profile_size)
        )
    ]
    rows = keys // (count_radix * code_radix)
    return ngrams, rows, keys % code_radix, positions_in_runs(rows)


def _count_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams, and the text index, n-gram code and count per text and n-gram.

    Only the longest n-gram at each position is counted directly. Shorter n-grams at that position
    are its prefixes, so the counts for each size are aggregated from those of the next larger size.
    """
    word_ids, longest, prefixes = _find_longest_ngrams(words)
    ngrams, prefixes = np.unique(prefixes, return_inverse=True)
    # Renumber the longest n-grams so that those sharing a prefix are contiguous.
    new_codes = prefixes[0]
    for codes in prefixes[1:]:
        _, new_codes = np.unique(new_codes * len(ngrams) + codes, return_inverse=True)
    prefixes[:, new_codes] = prefixes.copy()

    rows, longest, counts = words.feature_counts(word_ids, new_codes[longest])
    parts = []
    for size, prefix_codes in zip(NGRAM_SIZES[::-1], prefixes[::-1]):
        codes = prefix_codes[longest]
        run_starts = np.flatnonzero(run_start_mask(rows, codes))
        rows = rows[run_starts]
        longest = longest[run_starts]
        codes = codes[run_starts]
        counts = np.add.reduceat(counts, run_starts)
        full_length = np.flatnonzero(codes >= np.searchsorted(ngrams, size << 60))
        parts.append((rows[full_length], codes[full_length], counts[full_length]))
    return ngrams, *map(np.concatenate, zip(*parts))


def _find_longest_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, ...]:
    """Return the word id and longest n-gram's code at each vocabulary position, plus the prefixes.

    The prefixes are a matrix of hashes with one row per size and one column per code. For sizes
    greater than an n-gram's length, the prefix is the n-gram itself.
    """
    by_size = _hash_ngrams(words)
    word_ids, hashes = next(by_size)
    remaining_chars = np.cumsum(np.bincount(word_ids))[word_ids] - np.arange(
        len(word_ids)
    )
    prefixes = [hashes]
    for size, (_, hashes) in zip(NGRAM_SIZES[1:], by_size):
        prefixes.append(prefixes[-1].copy())
        prefixes[-1][remaining_chars >= size] = hashes

    encoded = pa.array(prefixes[-1]).dictionary_encode()
    longest = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[longest] = np.arange(len(longest))
    return word_ids, longest, np.array([hashes[positions] for hashes in prefixes])
