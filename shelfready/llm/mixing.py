"""Mix corpus sources to target weights using Poisson resampling.

Each source gets a sampling rate: its target size divided by its actual size. A document's copy
count is Poisson-distributed with that mean, so a rate below 1 downsamples a source and a rate above
1 upsamples it. All randomness comes from hashes, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.llm.joins import join_small_or_large
from shelfready.sources.tables import create_small_table


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the total ``size``, target ``share`` and sampling ``rate`` of each ``source``.

    Shares are proportional to ``weights``, where unlisted sources have weight 0 and ``None`` is the
    key for the null source. Without ``weights`` they are proportional to source size raised to
    ``exponent``, which balances large and small sources. The mixture is ``epochs`` times the size
    of the corpus.

    ``size`` measures a document, in characters by default; null and negative values count as 0. A
    missing or zero-size source gets no share, and its weight is redistributed among the others.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    size = F.greatest(F.length("text") if size is None else size, F.lit(0))
    sources = docs.groupBy("source").agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", exponent))
    else:
        source_weights = create_small_table(
            docs.sparkSession, "listed string, weight double", weights.items()
        )
        sources = sources.join(source_weights, F.expr("source <=> listed"), "left")
    sources = materialize(
        sources.withColumn("weight", F.expr("if(size > 0, weight, null)"))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.zeroifnull(F.try_divide("weight", F.lit(total_weight or 0.0)))
    rate = F.zeroifnull(F.try_divide(share * epochs * (total_size or 0.0), "size"))
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample rows at their source's ``rate`` and return them in a global random order.

    Adds a zero-based ``copy`` index and ``shuffle_key``, the ascending sort key. Existing columns
    with those names are replaced; all others are preserved. The random draw depends only on
    ``seed``, ``doc_id`` and ``text``, so identical rows get the same number of copies. The null
    source is treated like any other, and sources without a rate are dropped. Rows are never grouped
    by source, so source skew adds no cost. Empty input produces an empty DataFrame.
    """
    docs = docs.drop("copy", "shuffle_key")
    # Wrap the join key in a struct to make the join null-safe.
    source_key = F.struct("source").alias("source")
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    packed = docs.select(source_key, row_hash, F.struct("*").alias("doc"))
    with_rates = join_small_or_large(
        packed, rates.where("rate > 0").select(source_key, "rate"), "source"
    )
    with_counts = with_rates.withColumn(
        "n_copies", poisson_quantile(_hash_to_uniform("draw"), F.col("rate"))
    )
    copies = with_counts.select(
        "doc",
        "draw",
        F.expr("explode(if(n_copies > 0, sequence(0, n_copies - 1), null)) AS copy"),
    )
    shuffle_key = F.shiftrightunsigned(F.xxhash64("draw", "copy"), 1).alias(
        "shuffle_key"
    )
    copies = copies.select("doc.*", "copy", shuffle_key)

    # Keys are uniform, so balanced range bounds are known without a global sort's sampling pass.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.shiftright(
        F.shiftright("shuffle_key", 32) * n_partitions, 31
    ).cast("int")
    return copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``. Requires ``mean`` > 0.

    Terms are kept in log space because exp(-mean) underflows to 0 for a mean of 746 or more. The
    sum stops ten standard deviations above the mean, where the tail is below double precision.
    """

    def add_term(state: Column, count: Column) -> Column:
        total = state.total + F.exp(state.log_term)
        return _poisson_state(
            state.log_term + F.log(mean / count),
            total,
            F.when(total <= probability, count).otherwise(state.quantile),
        )

    counts = F.sequence(F.lit(1), (mean + 10 * F.sqrt(mean) + 10).cast("int"))
    initial_state = _poisson_state(-mean.cast("double"), F.lit(0.0), F.lit(0))
    return F.aggregate(counts, initial_state, add_term).quantile


def _poisson_state(log_term: Column, total: Column, quantile: Column) -> Column:
    return F.struct(
        log_term.alias("log_term"), total.alias("total"), quantile.alias("quantile")
    )


def _hash_to_uniform(hash_column: str) -> Column:
    return F.shiftrightunsigned(hash_column, 11) / float(1 << 53)
