"""Near-duplicate detection: SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Documents whose signatures match in a band share a *bucket*. Enumerating a bucket's pairs is
quadratic in its size, so documents are compared in bounded-size *tiles* instead. A task compares
the full shingle sets within a tile and emits at most one edge per document.

1. Documents with identical sets are linked to the one with the smallest id, which represents them.
2. Every document is compared with two *anchors*: the smallest id across all its buckets, and the
   smallest id in its smallest bucket. This connects nearly every duplicate group in time linear in
   the group's size, even within a large bucket of documents that only share a passage.
3. If a bucket still spans several components, all pairs that could connect them are compared: first
   with a parity bitmap filter that has no false negatives, then by text if they pass. The result
   therefore includes every connection that all-pairs verification of every bucket would find.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.llm import superminhash
from shelfready.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    matrix_to_list_array,
)
from shelfready.llm.superminhash import (
    compute_band_keys,
    passes_parity_filter,
    shingle_sets,
    pairwise_jaccard_mask,
)
from shelfready.llm.texts import map_texts, sanitize_text
from shelfready.operators.graph import connected_components
from shelfready.operators.skew import possibly_among, skew_safe_join

# Computing a signature uses one byte of memory per slot per shingle.
_SKETCH_BATCH_BYTES = 1 << 20
# Minimum document weight, in shingles. This bounds the number of documents per block.
_MIN_DOC_WEIGHT = 2048
_REPRESENTATIVE_SAMPLING_INTERVAL = 16
# Blocks of one `family` per block group (`rack`). Must be a power of two, as block ids are offsets
# from the group id.
_BLOCKS_PER_GROUP = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and sizing for the near-duplicate search.

    Texts are compared as sets of shingles of ``shingle_words`` words, with A-Z lowercased; a
    shorter text is a single shingle. Two texts match if their Jaccard similarity is at least
    ``threshold``. ``miss_rate`` is the LSH false negative rate for pairs exactly at the threshold;
    it is much lower for more similar pairs. ``block_shingles`` controls tile size and does not
    affect the matches that banding finds.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    miss_rate: float = 1e-6
    block_shingles: int = 1 << 19


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is
    ``kept``. A text without words matches nothing. Rows sharing an id are one document, with the
    edges of all its texts. A row with a null id has no edges or component and is always kept. Empty
    input produces an empty DataFrame.
    """
    sketches = materialize(_compute_sketches(docs, similarity))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sketches = materialize(
        valid_sketches.groupBy("fingerprint", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
    )
    exact_match_edges = skew_safe_join(
        valid_sketches.selectExpr("fingerprint", "doc_id AS copy_id"),
        unique_sketches.select("fingerprint", "doc_id"),
        "fingerprint",
    ).drop("fingerprint")

    members = materialize(_find_shared_buckets(unique_sketches))
    candidates = materialize(_with_texts(members, docs))
    edges = _verified_links(_build_anchor_tiles(candidates, similarity), similarity)
    components = connected_components(edges.union(exact_match_edges))

    groups = _with_component(sketches.select("doc_id", "n_shingles"), components)
    unresolved = _find_cross_component_candidates(
        _with_component(members, components), candidates, similarity
    )
    if not unresolved.isEmpty():
        edges = _verified_links(
            _build_cross_component_tiles(unresolved, candidates, similarity), similarity
        )
        groups = _with_component(groups, connected_components(edges), "component_id")
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    duplicate_ids = materialize(
        find_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .where("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    packed = docs.select("doc_id", F.struct("*").alias("doc"))
    unique_docs = skew_safe_join(packed, duplicate_ids, "doc_id", "left_anti").select(
        "doc.*"
    )
    repeated_ids = duplicate_ids.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = skew_safe_join(packed, repeated_ids, "doc_id", "left_semi").select(
        "doc.*"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    bands = superminhash.choose_lsh_bands(
        float(similarity.threshold), similarity.miss_rate
    )

    def sketch_batch(texts):
        sets = shingle_sets(texts, similarity.shingle_words)
        shingles_per_doc = np.split(sets.values, lengths_to_offsets(sets.sizes)[1:-1])
        fingerprints = [xxhash.xxh3_128_digest(values) for values in shingles_per_doc]
        return (
            sets.sizes,
            fingerprints,
            matrix_to_list_array(compute_band_keys(sets, *bands)),
        )

    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return map_texts(docs, sketch_batch, schema, [doc_id], _SKETCH_BATCH_BYTES)


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with bucket ``count`` and minimum id ``leader``."""
    members = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_stats = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("count"))
        .where("count > 1")
    )
    return skew_safe_join(members, bucket_stats, "bucket")


def _with_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each bucket member's text, its ``weight`` for block sizing, and its ``anchors``."""
    # The fractional term breaks ties between equal-sized buckets consistently for all members.
    smallest_bucket_anchor = "min_by(leader, count + bucket / 1e20)"
    doc_anchors = materialize(
        members.groupBy("doc_id").agg(
            F.expr(
                f"array_distinct(array(min(leader), {smallest_bucket_anchor})) AS anchors"
            ),
            F.greatest(F.max("n_shingles"), F.lit(_MIN_DOC_WEIGHT)).alias("weight"),
        )
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    texts = possibly_among(texts, doc_anchors, ["doc_id"])
    return skew_safe_join(texts, doc_anchors, "doc_id").distinct()


def _assign_blocks(
    docs: DataFrame, group_key: str, similarity: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group into blocks (``part``), in proportion to its total ``weight``."""
    n_parts = F.ceil(F.sum("weight") / similarity.block_shingles).alias("n_parts")
    with_part_counts = skew_safe_join(
        docs, docs.groupBy(group_key).agg(n_parts), group_key
    )
    return with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "n_parts")
    ).drop("n_parts")


def _build_anchor_tiles(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles by arranging each anchor's blocks in a binary tree, with the anchor in the root.

    A sample of each block's documents is also assigned to its parent, to connect edges across blocks.
    """
    anchor_members = candidates.select(
        "doc_id", "weight", F.explode("anchors").alias("anchor")
    )
    blocks = _assign_blocks(anchor_members, "anchor", similarity)
    parent = (
        f"if(hash(doc_id) % {_REPRESENTATIVE_SAMPLING_INTERVAL} = 0, part DIV 2, part)"
    )
    assignments = blocks.selectExpr(
        "anchor",
        f"stack(3, doc_id, part, doc_id, {parent}, anchor, 0L) AS (doc_id, part)",
    ).distinct()
    assignments = assignments.selectExpr(
        "doc_id", "doc_id AS node", "xxhash64(anchor, part) AS tile"
    )
    return skew_safe_join(assignments, candidates.select("doc_id", "text"), "doc_id")


def _find_cross_component_candidates(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of multi-component buckets, pruning those that cannot match another component.

    A document cannot reach the threshold if too few of its shingles occur in another component.
    This eliminates large buckets of documents that only share a passage.
    """
    members = materialize(members.select("bucket", "doc_id", "component_id"))
    members = materialize(_filter_multi_component_groups(members, "bucket"))

    def list_shingles(texts):
        sets = shingle_sets(texts, similarity.shingle_words)
        return sets.sizes, to_list_array(sets.values.view(np.int64), sets.sizes)

    texts = candidates.join(members.drop("bucket").distinct(), "doc_id")
    schema = "size long, shingles array<long>"
    passthrough_columns = ["doc_id", "component_id"]
    sets = materialize(map_texts(texts, list_shingles, schema, passthrough_columns))
    shingles = sets.select(
        *passthrough_columns, "size", F.explode("shingles").alias("shingle")
    )
    threshold = similarity.threshold
    eligible_docs = (
        _filter_multi_component_groups(shingles, "shingle")
        .groupBy("doc_id", "size")
        .count()
        .where(f"count * {threshold.denominator} >= size * {threshold.numerator}")
    )
    members = materialize(members.join(eligible_docs, "doc_id", "left_semi"))
    return materialize(_filter_multi_component_groups(members, "bucket"))


def _filter_multi_component_groups(rows: DataFrame, key: str) -> DataFrame:
    is_multi_component = (F.min("component_id") < F.max("component_id")).alias(
        "is_mixed"
    )
    multi_component_keys = rows.groupBy(key).agg(is_multi_component).where("is_mixed")
    return skew_safe_join(rows, multi_component_keys, key, "left_semi")


def _build_cross_component_tiles(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a tile per block pair, containing the documents that may connect two components.

    Block groups of a bucket's largest component (``host``) need no comparison with each other. The
    remaining documents (``is_guest``) go into separate block groups, so a few of them cost only one
    pass over a large component. Block groups are screened without shuffling their texts.
    """
    component_sizes = members.groupBy("component_id").count()
    with_sizes = skew_safe_join(members, component_sizes, "component_id")
    largest_components = with_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component_id")).alias("host")
    )
    members = materialize(skew_safe_join(members, largest_components, "bucket"))

    is_outside_largest = F.expr("component_id != host.component_id")
    docs = members.groupBy("doc_id", "component_id").agg(F.max("host").alias("host"))
    docs = docs.withColumn("family", F.xxhash64("host", is_outside_largest)).join(
        candidates, "doc_id"
    )
    blocks = materialize(
        _assign_blocks(docs, "family", similarity).selectExpr(
            "doc_id",
            "component_id AS node",
            "text",
            f"xxhash64(family, part DIV {_BLOCKS_PER_GROUP}) & -{_BLOCKS_PER_GROUP} AS rack",
            f"rack + part % {_BLOCKS_PER_GROUP} AS block",
        )
    )

    def compute_parity_summaries(texts):
        sets = shingle_sets(texts, similarity.shingle_words)
        return sets.sizes, superminhash.compute_parity_bitmaps(sets)

    passthrough_columns = blocks.drop("text").columns
    summaries = map_texts(
        blocks,
        compute_parity_summaries,
        "size long, parity array<long>",
        passthrough_columns,
    )
    with_groups = members.join(blocks.select("doc_id", "rack"), "doc_id")
    group_pairs = _find_block_group_pairs(
        with_groups.withColumn("is_guest", is_outside_largest)
    ).selectExpr("xxhash64(racks) AS meeting", "explode(racks) AS rack")
    assignments = _screen_tile_assignments(
        skew_safe_join(group_pairs, summaries, "rack"), similarity
    )
    return skew_safe_join(assignments, blocks, "doc_id")


def _find_block_group_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct block group pairs (``racks``) to compare.

    Both groups share a bucket, and at least one has a member outside its largest component.
    """
    bucket_groups = materialize(
        members.groupBy("bucket", "rack").agg(F.expr("any(is_guest) AS has_guest"))
    )
    probe_groups = bucket_groups.where("has_guest").selectExpr(
        "bucket", "rack AS guest_rack"
    )
    return (
        skew_safe_join(bucket_groups, probe_groups, "bucket")
        .selectExpr("array_distinct(sort_array(array(rack, guest_rack))) AS racks")
        .distinct()
    )


def _screen_tile_assignments(
    pair_summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``tile`` for each block where a document may match another component."""

    def screen_group_pair(pair: pa.Table) -> pa.Table:
        group_ids = pair["rack"].to_numpy()
        nodes = pair["node"].to_numpy()
        block_ids, block_codes = np.unique(
            pair["block"].to_numpy(), return_inverse=True
        )
        right = np.flatnonzero(group_ids == group_ids.max())
        has_candidate = np.zeros((len(pair), len(block_ids)), bool)
        for block_code in np.unique(block_codes[group_ids == group_ids.min()]):
            left = np.flatnonzero(block_codes == block_code)
            may_match = passes_parity_filter(
                pair.take(left), pair.take(right), similarity.threshold
            )
            rows, columns = np.nonzero(may_match & (nodes[left, None] != nodes[right]))
            has_candidate[left[rows], block_codes[right[columns]]] = has_candidate[
                right[columns], block_code
            ] = True
        rows, other_codes = np.nonzero(has_candidate)
        columns = [
            pair["doc_id"].take(rows),
            block_ids[block_codes[rows]],
            block_ids[other_codes],
        ]
        return pa.table(columns, ["doc_id", "own", "other"])

    assignments = pair_summaries.groupBy("meeting").applyInArrow(
        screen_group_pair, "doc_id long, own long, other long"
    )
    return assignments.selectExpr(
        "doc_id", "xxhash64(sort_array(array(own, other))) AS tile"
    )


def _verified_links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges from each text's ``node`` to the smallest node reachable within its ``tile``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
        is_similar = pairwise_jaccard_mask(sets, similarity.threshold)
        nodes = tile["node"].to_numpy()
        labels, previous_labels = nodes, None
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                np.where(is_similar, labels, labels[:, None]).min(axis=1),
                labels,
            )
        return pa.table({"node": nodes, "least": labels}).filter(labels != nodes)

    by_tile = tiles.select("tile", "node", "text").groupBy("tile")
    return by_tile.applyInArrow(verify_tile, "node long, least long")


def _with_component(
    rows: DataFrame, components: DataFrame, node: str = "doc_id"
) -> DataFrame:
    """Set ``component_id`` to the component of ``node``, or to the node itself if it has no edges."""
    joined = skew_safe_join(rows, components.toDF(node, "least"), node, "left")
    return joined.withColumn("component_id", F.coalesce("least", node)).drop("least")
