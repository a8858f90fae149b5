"""Toxicity classifier using mean-pooled subword embeddings and a linear softmax layer.

Subwords are character n-grams, so an unseen misspelling still shares most of its embeddings with
the original word. The embeddings and softmax layer are trained jointly in NumPy on a bounded
sample whose texts stay on the executors. Scoring requires no shuffle.

Subwords are hashed into a fixed-size embedding table. The most discriminative subword in a bucket
gets a dedicated embedding, so benign subwords that collide with it do not inherit its weight.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, parallelism
from shelfready.llm.arrays import to_list_array, positions_in_runs, run_start_mask
from shelfready.llm.texts import (
    TokenizedTexts,
    character_ngrams,
    normalize_words,
    map_texts,
    split_words,
    split_text_batches,
    sanitize_text,
)

SUBWORD_SIZES = range(3, 7)
N_BUCKETS = 1 << 18
THRESHOLD = 0.5
_BATCH_BYTES = 1 << 20
# Pad each embedding bag with this many zero vectors (about 30 words) so that a single spurious
# n-gram cannot cause a false positive on a very short text.
_PADDING = 500
# Discriminative subwords make up about 1% of a toxic text. Expressing frequencies as percentages
# keeps the gradient steps well scaled.
_PERCENT = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Up to ``max_docs_per_label`` documents per label are sampled by hash. A subword is
    discriminative if it occurs in multiple toxic documents, is over ``min_lift`` times as frequent
    there as in clean ones, and has a G-test statistic of at least ``min_evidence``. For this test,
    occurrences are capped at ``max_uses`` per document. The discriminative embeddings and softmax
    layer are trained for ``steps`` iterations on the collected subword frequencies. All embeddings
    are then fine-tuned for ``passes`` epochs of one conservative step each, which captures weak
    signals without overfitting to a few documents.

    Repetitive spam amplifies any accidental similarity to an insult. To compensate, each clean
    document also yields a synthetic non-toxic spam example: its most toxic-looking phrase of
    ``spam_words`` words, repeated to the document's length. The example's weight is
    ``spam_weight`` divided by the document's phrase count.
    """

    max_docs_per_label: int = 3000
    min_lift: float = 4.0
    min_evidence: float = 25.0
    max_uses: int = 4
    spam_words: int = 8
    spam_weight: float = 0.1
    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.1
    weight_decay: float = 0.05
    passes: int = 2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Discriminative subword hashes, embeddings (dedicated, then hashed) and the softmax layer."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def vector_rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index in ``embeddings`` for each subword hash."""
        indices = _lookup_subword_indices(hashes, self.subwords)
        buckets = hashes.view(np.int64) & N_BUCKETS - 1
        return indices + buckets * (indices == len(self.subwords))

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        # The layer is linear, so averaging its outputs equals applying it to the mean embedding.
        words, n_subwords = _tokenize_and_count_subwords(texts)
        word_margins = np.zeros(len(words.vocabulary))
        for word_ids, hashes in character_ngrams(words.vocabulary, SUBWORD_SIZES):
            word_margins += np.bincount(
                word_ids, self._margins[self.vector_rows(hashes)], len(word_margins)
            )
        margin = _PERCENT * words.totals(word_margins) / (
            n_subwords + _PADDING
        ) + np.diff(self.bias)
        return np.where(n_subwords > 0, _sigmoid(margin), 0.0)

    @cached_property
    def _margins(self) -> np.ndarray:
        return _margins(self.embeddings, self.weights)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other values and labels with no matching document are ignored. Conflicting labels resolve to
    toxic. Documents are deduplicated by ID and by text. With no toxic examples, the model predicts
    every text as non-toxic.
    """
    sample = materialize(_sample_training_docs(docs, labels, config))
    subwords = _select_discriminative_subwords(sample, config)

    def build_bags(texts):
        words, n_subwords = _tokenize_and_count_subwords(texts)
        return *_build_embedding_bags(
            words, subwords, 1 / (n_subwords + _PADDING)
        ), np.ones(len(texts))

    def build_spam_bags(texts):
        words, n_subwords = _tokenize_and_count_subwords(texts)
        phrases, n_phrases = _select_top_phrases(words, subwords, config.spam_words)
        repeats = n_subwords / np.maximum(_count_subwords(phrases), 1)
        weight = config.spam_weight / np.maximum(n_phrases, 1)
        return (
            *_build_embedding_bags(
                phrases, subwords, repeats / (n_subwords + _PADDING)
            ),
            weight,
        )

    schema = "columns array<int>, shares array<float>, weight double"
    passthrough_cols = ["doc_id", "toxic"]
    original_bags = map_texts(
        sample, build_bags, schema, passthrough_cols, _BATCH_BYTES
    )
    spam_bags = map_texts(
        sample.where("toxic = 0"),
        build_spam_bags,
        schema,
        passthrough_cols,
        _BATCH_BYTES,
    )
    examples = [df.toArrow().sort_by("doc_id") for df in (original_bags, spam_bags)]
    model = _fit(subwords, pa.concat_tables(examples), config)
    for _ in range(config.passes):
        model = _fine_tune(model, sample, config)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if toxic) for each row.

    Null texts and texts without letters score 0. Empty input produces empty output.
    """
    scored = map_texts(docs, lambda texts: [model.probabilities(texts)], "score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that :func:`score` predicts as toxic, preserving all columns."""

    @F.arrow_udf("double")
    def score_toxicity(texts: pa.Array) -> pa.Array:
        batches = split_text_batches(
            pa.table({"text": texts}).to_batches(), _BATCH_BYTES
        )
        return pa.array(
            np.concatenate([model.probabilities(batch["text"]) for batch in batches])
        )

    return docs.where(score_toxicity(sanitize_text()) < THRESHOLD)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    labelled = materialize(
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampling_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    clean, toxic = (
        labelled.where(F.col("toxic") == label)
        .orderBy(sampling_hash)
        .limit(config.max_docs_per_label)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy(sanitize_text())
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .repartition(parallelism(docs.sparkSession), "doc_id")
    )


def _select_discriminative_subwords(
    sample: DataFrame, config: TrainingConfig
) -> np.ndarray:
    def count_occurrences(batches):
        for batch in split_text_batches(batches, _BATCH_BYTES):
            words = _tokenize_and_count_subwords(batch["text"])[0]
            labels = batch["toxic"].to_numpy()
            for word_ids, hashes in character_ngrams(words.vocabulary, SUBWORD_SIZES):
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                rows, codes, counts = words.feature_counts(
                    word_ids, encoded.indices.to_numpy()
                )
                counts_by_label = np.zeros((2, len(encoded.dictionary)))
                np.add.at(
                    counts_by_label,
                    (labels[rows], codes),
                    np.minimum(counts, config.max_uses),
                )
                yield pa.record_batch(
                    [encoded.dictionary, *counts_by_label],
                    ["subword", "clean", "toxic"],
                )

    n_clean, n_toxic = sample.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    subword_counts = (
        sample.mapInArrow(count_occurrences, "subword long, clean double, toxic double")
        .groupBy("subword")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )

    def log_likelihood(hits, total):
        return sum(
            F.zeroifnull(n * F.log(n / max(total, 1))) for n in (hits, total - hits)
        )

    clean, toxic = F.col("clean"), F.col("toxic")
    n_clean = n_clean * config.max_uses
    n_toxic = n_toxic * config.max_uses
    alt_log_likelihood = log_likelihood(clean, n_clean) + log_likelihood(toxic, n_toxic)
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(clean + toxic, n_clean + n_toxic)
    )
    has_lift = toxic * n_clean > config.min_lift * clean * n_toxic
    in_multiple_docs = toxic > config.max_uses
    discriminative = subword_counts.where(
        in_multiple_docs & has_lift & (g_statistic >= config.min_evidence)
    )
    top_subword = F.min(F.struct(-g_statistic, "subword")).alias("strongest")
    top_per_bucket = (
        discriminative.groupBy(F.pmod("subword", N_BUCKETS))
        .agg(top_subword)
        .orderBy("strongest")
    )
    return (
        top_per_bucket.select("strongest.subword")
        .toArrow()["subword"]
        .to_numpy()
        .view(np.uint64)
    )


def _tokenize_and_count_subwords(
    texts: pa.StringArray,
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts, normalized to letters only, and the subword count per text."""
    words = split_words(texts)
    words = words._replace(vocabulary=normalize_words(words.vocabulary))
    return words, _count_subwords(words)


def _count_subwords(words: TokenizedTexts) -> np.ndarray:
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    return words.totals(
        sum(np.maximum(lengths + 3 - size, 0) for size in SUBWORD_SIZES)
    )


def _select_top_phrases(
    words: TokenizedTexts, subwords: np.ndarray, phrase_length: int
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return each text's phrase with the most ``subwords`` matches, and its phrase count.

    Phrases are non-overlapping chunks of up to ``phrase_length`` words.
    """
    hits = np.zeros(len(words.vocabulary))
    for word_ids, hashes in character_ngrams(words.vocabulary, SUBWORD_SIZES):
        hits += np.bincount(
            word_ids,
            _lookup_subword_indices(hashes, subwords) < len(subwords),
            len(hits),
        )
    is_phrase_start = positions_in_runs(words.rows) % phrase_length == 0
    phrase_ids = np.cumsum(is_phrase_start) - 1
    rows = words.rows[is_phrase_start]
    ranked = np.lexsort((-np.bincount(phrase_ids, hits[words.codes]), rows))
    in_top_phrase = np.isin(phrase_ids, ranked[run_start_mask(rows)])
    top_phrases = words._replace(
        codes=words.codes[in_top_phrase], rows=words.rows[in_top_phrase]
    )
    return top_phrases, np.bincount(rows, minlength=words.n_texts)


def _build_embedding_bags(
    words: TokenizedTexts, subwords: np.ndarray, scales: np.ndarray
) -> tuple[pa.ListArray, ...]:
    """Return each text's embedding indices and their frequencies as percentages.

    ``scales`` holds the relative frequency of a single occurrence in each text.
    """
    rows, columns, counts = map(
        np.concatenate, zip(*_iter_subword_counts(words, subwords))
    )
    frequencies = _PERCENT * counts * scales[rows]
    order = np.argsort(rows, kind="stable")
    sizes = np.bincount(rows, minlength=words.n_texts)
    return to_list_array(columns[order], sizes), to_list_array(
        frequencies[order].astype(np.float32), sizes
    )


def _iter_subword_counts(words: TokenizedTexts, subwords: np.ndarray):
    for word_ids, hashes in character_ngrams(words.vocabulary, SUBWORD_SIZES):
        yield words.feature_counts(word_ids, _lookup_subword_indices(hashes, subwords))


def _lookup_subword_indices(hashes: np.ndarray, subwords: np.ndarray) -> np.ndarray:
    return pc.index_in(hashes, pa.array(subwords)).fill_null(len(subwords)).to_numpy()


def _margins(embeddings: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each embedding's logit margin (toxic minus clean), appending 0 for the zero vector."""
    return np.append(np.diff(embeddings @ weights), 0)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Return the sigmoid of the logit margin, which is equivalent to a two-class softmax."""
    return np.exp(-np.logaddexp(0, -margin))


def _fit(subwords: np.ndarray, bags: pa.Table, config: TrainingConfig) -> ToxicityModel:
    """Minimize weighted cross-entropy with full-batch Adam; hash bucket embeddings stay zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (len(subwords), config.dimensions))
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    bias = np.array([2.0, -2.0])
    parameters = (embeddings, weights, bias)
    bags = bags.combine_chunks()
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, config.steps + 1):
        gradients = _compute_gradients(*parameters, bags, config.weight_decay)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9
            param -= config.learning_rate * first_moment / (1 - 0.9**step) / rms
    embedding_table = np.pad(embeddings.astype(np.float32), [(0, N_BUCKETS), (0, 0)])
    return ToxicityModel(subwords, embedding_table, weights, bias)


def _compute_gradients(
    embeddings: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
    bags: pa.Table,
    weight_decay: float,
) -> tuple[np.ndarray, ...]:
    labels = bags["toxic"].to_numpy()
    sample_weights = bags["weight"].to_numpy()
    rows = pc.list_parent_indices(bags["columns"]).to_numpy()
    columns, frequencies = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("columns", "shares")
    )
    margins = _margins(embeddings, weights)
    margin = np.bincount(rows, frequencies * margins[columns], len(labels)) + np.diff(
        bias
    )
    errors = sample_weights * (_sigmoid(margin) - labels)
    logit_gradients = np.bincount(columns, frequencies * errors[rows], len(margins))[
        :-1, None
    ] * [-1, 1]
    return (
        logit_gradients @ weights.T + weight_decay * embeddings,
        embeddings.T @ logit_gradients + weight_decay * weights,
        errors.sum() * np.array([-1, 1]),
    )


def _fine_tune(
    model: ToxicityModel, sample: DataFrame, config: TrainingConfig
) -> ToxicityModel:
    """Apply one gradient step to all embeddings, sized so that the sample loss cannot increase.

    Each task accumulates a gradient and a curvature bound per embedding. The bound holds because
    the loss's second derivative is at most 1/4 and a text's frequencies sum to at most 100.
    """

    def accumulate_gradients(batches):
        sums = np.zeros((2, len(model.embeddings)))
        for batch in split_text_batches(batches, _BATCH_BYTES):
            words, n_subwords = _tokenize_and_count_subwords(batch["text"])
            scales = _PERCENT / (n_subwords + _PADDING)
            errors = model.probabilities(batch["text"]) - batch["toxic"].to_numpy()
            per_occurrence = errors * scales, scales * _PERCENT / 4
            per_word = [
                np.bincount(words.codes, values[words.rows])
                for values in per_occurrence
            ]
            for word_ids, hashes in character_ngrams(words.vocabulary, SUBWORD_SIZES):
                rows = model.vector_rows(hashes)
                sums += [
                    np.bincount(rows, values[word_ids], sums.shape[1])
                    for values in per_word
                ]
        active_rows = np.flatnonzero(sums[1])
        yield pa.record_batch(
            [active_rows, *sums[:, active_rows]], ["row", "slope", "curvature"]
        )

    step = -F.sum("slope") / (F.sum("curvature") + config.weight_decay)
    partial_sums = sample.mapInArrow(
        accumulate_gradients, "row long, slope double, curvature double"
    )
    rows, steps = (
        column.to_numpy() for column in partial_sums.groupBy("row").agg(step).toArrow()
    )
    toxic_direction = np.diff(model.weights).ravel()
    embeddings = model.embeddings.copy()
    embeddings[rows] += np.outer(
        steps, toxic_direction / max(toxic_direction @ toxic_direction, 1e-30)
    )
    return replace(model, embeddings=embeddings)
