"""Joins and running totals that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfready.cluster import materialize, parallelism

# 2**22 64-bit words: at most four million broadcast rows, and few false positives below 10**8 keys.
_BITMAP_WORDS = 1 << 22

# Approximate rows per side of a salted join tile, and the minimum task count given enough tiles.
_TILE_SIDE = 512
_MIN_TILE_TASKS = 64


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. A side
    that was just grouped or joined on the same key skips its shuffle, which leaves the hot key in a
    single task. Adding the key's hash to the join keys forces a shuffle on each side. A side that
    turns out to be small is still broadcast. Except in inner joins, only ``left`` may be skewed.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    left, right = (df.withColumn("key_hash", key_hash) for df in (left, right))
    return left.join(right, ["key_hash", *join_keys], how).drop("key_hash")


def salted_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner equi-join with salting to balance the output, even if a key is hot on both sides.

    AQE detects skew from input size, so it misses a few thousand rows that fan out to millions.
    This join counts both sides first and splits each hot key's Cartesian product into tiles. An
    optional ``n_copies`` column gives a row's multiplicity, which is expanded only within its tile.
    Pre-aggregate identical rows this way, since they would otherwise all hash to the same tile.
    Both sides are read several times, so materialize them first.
    """
    sides = {
        "left": _with_side_multiplicity(left, "left"),
        "right": _with_side_multiplicity(right, "right"),
    }
    counts = [rows.select(on, f"{side}_copies") for side, rows in sides.items()]

    def build_salt_count_expr(total_col: str, other_total_col: str) -> str:
        return f"ceil({total_col} / greatest({_TILE_SIDE}, {_TILE_SIDE**2} / {other_total_col}))"

    hot_keys = (
        counts[0]
        .unionByName(counts[1], allowMissingColumns=True)
        .groupBy(on)
        .agg(*(F.sum(f"{side}_copies").alias(f"{side}_total") for side in sides))
        .where(f"double(left_total) * right_total > {_TILE_SIDE**2}")
        .withColumn(
            "left_parts", F.expr(build_salt_count_expr("left_total", "right_total"))
        )
        .withColumn(
            "right_parts", F.expr(build_salt_count_expr("right_total", "left_total"))
        )
    )
    if not hot_keys.isEmpty():
        hot_keys = materialize(hot_keys)
        (n_tiles,) = hot_keys.selectExpr(
            "sum(double(left_parts) * right_parts)"
        ).first()
        n_tasks = int(
            min(n_tiles, max(_MIN_TILE_TASKS, parallelism(left.sparkSession)))
        )
        salted_key = [on, "left_part", "right_part"]
        salted_sides = [
            _salt_and_replicate(
                skew_safe_join(sides[side], hot_keys, on), side, other_side
            )
            .select(*sides[side].columns, *salted_key[1:])
            .repartition(n_tasks, *salted_key)
            .hint("merge")
            for side, other_side in (("left", "right"), ("right", "left"))
        ]
        unsalted_sides = [
            skew_safe_join(rows, hot_keys, on, "left_anti") for rows in sides.values()
        ]
        hot_key_matches = (
            salted_sides[0].join(salted_sides[1], salted_key).drop(*salted_key[1:])
        )
        joined = skew_safe_join(*unsalted_sides, on).unionByName(hot_key_matches)
    else:
        joined = skew_safe_join(*sides.values(), on)
    exploded = joined.withColumn(
        "copy", F.expr("explode(sequence(1, left_copies * right_copies))")
    )
    return exploded.drop("copy", "left_copies", "right_copies")


def _with_side_multiplicity(rows: DataFrame, side: str) -> DataFrame:
    copies = F.col("n_copies") if "n_copies" in rows.columns else F.lit(1)
    return rows.withColumn(f"{side}_copies", copies.cast("long")).drop("n_copies")


def _salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
    """Assign rows to salt buckets and replicate them once per bucket of the other side.

    A row whose multiplicity exceeds the bucket size is split across buckets.
    """
    copies = F.col(f"{side}_copies")
    bucket_size = F.expr(f"ceil({side}_total / {side}_parts)")
    return (
        rows.withColumn("lot", F.hash(*rows.columns))
        .withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.ceil(copies / bucket_size) - 1))
        )
        .withColumn(f"{side}_part", F.expr(f"pmod(lot + piece, {side}_parts)"))
        .withColumn(
            f"{side}_copies",
            F.least(bucket_size, copies - F.col("piece") * bucket_size),
        )
        .withColumn(
            f"{other_side}_part",
            F.expr(f"explode(sequence(0, {other_side}_parts - 1))"),
        )
    )


def possibly_among(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop most rows whose key is not in ``wanted``, without a shuffle. An exact join must follow.

    The keys are hashed into a fixed-size Bloom filter, so the broadcast size is bounded regardless
    of the key count. More keys only raise the false positive rate.
    """
    return _apply_bloom_filter(rows, wanted, on, "bits & {bit} != 0")


def surely_not_among(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows that :func:`possibly_among` drops."""
    return _apply_bloom_filter(rows, wanted, on, "zeroifnull(bits) & {bit} = 0")


def _apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str], condition_template: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})")
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = wanted.groupBy(word_index.alias("word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    joined = rows.withColumn("word", word_index).join(
        F.broadcast(bitmap), "word", "left"
    )
    return joined.where(condition_template.format(bit=bit_mask)).drop("word", "bits")


def with_range_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition ID as ``block``.

    A window partitioned by ``block`` never spans more than one shuffle partition. Range boundaries
    are sampled and vary between actions, so materialize any result that will be read twice.
    """
    partitioned = materialize(rows).repartitionByRange(*order)
    return partitioned.withColumn("block", F.spark_partition_id())


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive running total of each amount, avoiding a single-partition window."""
    cumulative_window = (
        Window.partitionBy("block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = materialize(
        with_range_blocks(rows, order).withColumns(
            {
                name: F.sum(amount).over(cumulative_window)
                for name, amount in amounts.items()
            }
        )
    )
    # This unpartitioned window has only one row per shuffle partition, regardless of input size.
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        local_totals.groupBy("block")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "block",
            *(
                F.sum(name).over(preceding_blocks).alias(f"{name}_before")
                for name in amounts
            ),
        )
    )
    totals = [
        (F.col(name) + F.zeroifnull(f"{name}_before")).alias(name) for name in amounts
    ]
    return local_totals.join(F.broadcast(offsets), "block").select(
        *rows.columns, *totals
    )


def with_global_row_index(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a contiguous, zero-based row index in ``order``, using one range-partitioned sort."""
    partitioned = (
        materialize(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    )
    # These IDs are consecutive within a partition, so each partition needs only one offset.
    id_cols = {
        "block": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(id_cols))
    # This unpartitioned window has only one row per shuffle partition, regardless of input size.
    last_index = F.sum(F.count("*")).over(Window.orderBy("block")) - 1
    offsets = indexed.groupBy("block").agg(
        (last_index - F.max(output_col)).alias("shift")
    )
    global_index = (F.col(output_col) + F.col("shift")).alias(output_col)
    return indexed.join(F.broadcast(offsets), "block").select(
        *rows.columns, global_index
    )


def with_group_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1 like ``row_number``, spreading hot groups across tasks.

    A row's number is derived from its offset from the first row of its group in a global sort.
    """
    indexed = with_global_row_index(rows, [*group, *order], output_col).withColumn(
        "group", F.struct(*group)
    )
    group_starts = indexed.groupBy("group").agg(
        F.min(output_col).alias("first_position")
    )
    row_number = (F.col(output_col) - F.col("first_position") + 1).alias(output_col)
    return skew_safe_join(indexed, group_starts, "group").select(
        *rows.columns, row_number
    )


def one_per_group(
    rows: DataFrame, group: Sequence[str], pick: Callable[..., Column], order: Column
) -> DataFrame:
    """Select one row per group by ``order``, using ``pick`` (``F.min_by`` or ``F.max_by``).

    Unlike a window, an aggregate reduces a hot group to one row per task before the shuffle.
    """
    payload = F.struct(*(name for name in rows.columns if name not in group))
    return (
        rows.groupBy(*group)
        .agg(pick(payload, order).alias("picked"))
        .select(*group, "picked.*")
    )


def top_per_group(
    rows: DataFrame,
    group: str,
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a rank limit of up to 1,000 before the shuffle, so a hot group stays cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)
