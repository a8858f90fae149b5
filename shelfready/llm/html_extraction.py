"""Main-text extraction from web pages using wrapper induction.

1. Infer a *layout* for each host: the DOM tree of the most representative page in a small sample.
2. Parse every page once and align it with that layout using simple tree matching, which assigns
   each text block to a *slot*.
3. Aggregate over all pages of a host to induce its *wrapper*. Constant slots and texts are
   boilerplate, and the region with the most variable text holds the content. A host may have
   several *designs*, distinguished by headline position. A slot's frequency is measured among its
   *peers*: the pages of its designs that contain its region.
4. Apply the wrapper to the stored blocks.

Text is boilerplate only if it is shared by different *stories*: pages with different titles or
headlines. Repetition across versions of one story is therefore never enough. Markup hints, such as
``nav`` or an ``ad`` class, apply only where the wrapper is inconclusive. The full set of a host's
pages is never grouped into a single task.
"""

import json
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfready.cluster import materialize, new_shared_path
from shelfready.llm import dom
from shelfready.llm.arrays import to_object_array
from shelfready.llm.joins import join_small_or_large
from shelfready.llm.page_blocks import PAGE_SCHEMA, Block, Frame, aligned_page, article
from shelfready.llm.texts import BATCH_BYTES, split_text_batches, sanitize_text
from shelfready.operators.skew import skew_safe_join

# Maximum pages sampled per host to pick a layout. The layout only identifies the slots; they are
# classified using all pages.
_LAYOUT_CANDIDATES = 5
# A slot is frequent if it appears on more pages than one group of duplicates may account for.
_is_frequent_sql = "n_pages >= 0.4 * {}".format
# A slot is boilerplate if its content is mostly shared with other stories, or is mostly links.
_CONSTANT_SLOT_PREDICATE = (
    "n_shared >= 0.8 * n_pages OR heading = 0 AND link_chars >= 0.8 * n_chars"
)
# Constant text within a variable slot, such as a closing line, needs a stricter threshold.
_CONSTANT_TEXT_PREDICATE = "n_pages >= 5 AND n_pages >= 0.9 * slot_pages"
_MULTI_STORY_PREDICATE = "first_story < last_story"
_EMPTY_LAYOUT = json.dumps(dom.shape(dom.parse("")))


def extract(pages: DataFrame) -> DataFrame:
    """Extract the main text from each page's ``html``; return ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace and ``br`` within a block collapse to one space,
    and blocks are joined with ``\\n`` in page order. Null, empty and boilerplate-only pages produce
    empty text. A page whose URL has no host is processed using only its own markup and text. Pages
    with the same text count once for wrapper induction, but each gets an output row. Ties go to the
    first region, and to the layout of the page with the lowest hash. Empty input produces empty
    output.
    """
    pages = pages.selectExpr("page_id", "url", "html AS text")
    pages = pages.select("page_id", "url", _extract_host("url"), sanitize_text())
    aligned = _materialize_as_parquet(
        _align_pages(
            join_small_or_large(pages, _infer_host_layouts(pages), "host", "left")
        )
    )
    regions = F.array_sort(F.array_distinct("blocks.region"))
    aligned = aligned.withColumn("outline", F.xxhash64("host", regions))
    return _extract_articles(
        join_small_or_large(aligned, _induce_wrappers(aligned), "outline", "left")
    )


def _materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which stores blocks far more compactly than a checkpoint."""
    path = new_shared_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _extract_host(url_col: str) -> Column:
    host = F.regexp_extract(
        url_col, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit("")).alias("host")


def _infer_host_layouts(pages: DataFrame) -> DataFrame:
    pages = pages.where("host IS NOT NULL").withColumn(
        "lot", F.xxhash64("page_id", "url")
    )
    buckets = pages.groupBy("host", F.pmod("lot", _LAYOUT_CANDIDATES))
    sampled_hashes = buckets.agg(F.min("lot").alias("lot")).select("lot")
    candidates = join_small_or_large(pages, sampled_hashes, "lot")
    candidates = candidates.groupBy("host", "lot").agg(F.max("text").alias("text"))

    def select_best_layout(key: tuple, candidates: pa.Table) -> pa.Table:
        trees = [
            dom.parse(html) for html in candidates.sort_by("lot")["text"].to_pylist()
        ]
        layouts = map(dom.shape, trees)
        best_layout = max(
            layouts,
            key=lambda layout: sum(
                len(dom.match_layout(tree, layout)) for tree in trees
            ),
        )
        return pa.table({"host": [key[0]], "layout": [json.dumps(best_layout)]})

    return candidates.groupBy("host").applyInArrow(
        select_best_layout, "host string, layout string"
    )


def _align_pages(pages: DataFrame) -> DataFrame:
    passthrough_schema = pages.select("page_id", "url", "host").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(PAGE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def align_batches(batches):
        for batch in split_text_batches(batches, BATCH_BYTES):
            layouts = map(
                json.loads, to_object_array(batch["layout"].fill_null(_EMPTY_LAYOUT))
            )
            trees = map(dom.parse, to_object_array(batch["text"]))
            aligned_columns = zip(*map(aligned_page, trees, layouts))
            columns = [
                *batch.select(passthrough_schema.fieldNames()).columns,
                *aligned_columns,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return pages.mapInArrow(align_batches, schema)


def _induce_wrappers(aligned: DataFrame) -> DataFrame:
    """Compute each ``outline``'s ``template`` (boilerplate slots and digests) and region ``yields``.

    An outline identifies a host and the set of regions on a page. Only those regions are included,
    so a page's wrapper does not grow with the regions of the host's other designs.
    """
    pages = _materialize_as_parquet(_deduplicate_pages(aligned))
    slots = materialize(_classify_slots(pages))
    avg_content_chars_sql = (
        "if(constant OR heading > 0, 0, n_chars - link_chars) / design_pages"
    )
    slot_entries = slots.selectExpr(
        "host",
        "region",
        "if(constant, slot, null) AS key",
        f"if({_is_frequent_sql('design_pages')}, {avg_content_chars_sql}, null) AS yield",
    )
    slot_keys = ["host", "region", "slot"]
    slot_page_counts = slots.selectExpr(*slot_keys, "n_pages AS slot_pages")
    distinct_texts_sql = (
        "inline(array_distinct(transform(blocks, b -> (b.region, b.slot, b.digest))))"
    )
    text_entries = (
        pages.selectExpr("host", "story", distinct_texts_sql)
        .groupBy(*slot_keys, "digest")
        .agg(F.count("*").alias("n_pages"), *_story_range_aggs())
        .where(_MULTI_STORY_PREDICATE)
        .transform(skew_safe_join, slot_page_counts, slot_keys)
        .where(_CONSTANT_TEXT_PREDICATE)
        .selectExpr("host", "region", "digest AS key")
    )
    regions = (
        slot_entries.unionByName(text_entries, allowMissingColumns=True)
        .groupBy("host", "region")
        .agg(F.collect_list("key").alias("template"), F.sum("yield").alias("yield"))
    )
    outlines = pages.select("host", "outline", _explode_regions()).distinct()
    yield_entry = F.expr("if(yield IS NULL, null, (region, yield))")
    return (
        skew_safe_join(outlines, regions, ["host", "region"])
        .groupBy("outline")
        .agg(
            F.flatten(F.collect_list("template")).alias("template"),
            F.map_from_entries(F.collect_list(yield_entry)).alias("yields"),
        )
    )


def _deduplicate_pages(aligned: DataFrame) -> DataFrame:
    """Deduplicate pages per host and add ``design``, a hash of the headline or first block path."""
    block_struct_sql = (
        "(b.slot, b.region, b.digest, b.n_chars, b.link_chars, b.heading)"
    )
    return (
        aligned.where("host IS NOT NULL AND size(blocks) > 0")
        .withColumn("level", F.expr("array_min(array_remove(blocks.heading, 0))"))
        .withColumn("top", F.expr("filter(blocks, b -> b.heading = zeroifnull(level))"))
        .selectExpr(
            "host",
            "outline",
            "xxhash64(if(level = 1, array_distinct(top.path), slice(top.path, 1, 1))) AS design",
            "story",
            f"transform(blocks, b -> {block_struct_sql}) AS blocks",
        )
        .distinct()
    )


def _classify_slots(pages: DataFrame) -> DataFrame:
    """Return the slots that are frequent among their peers, with counts and a ``constant`` flag."""
    design_keys = ["host", "design"]
    design_counts = pages.groupBy(*design_keys).agg(F.count("*").alias("design_pages"))
    region_counts = (
        pages.select(*design_keys, _explode_regions())
        .groupBy(*design_keys, "region")
        .agg(F.count("*").alias("peer_pages"))
        .transform(skew_safe_join, design_counts, design_keys)
    )
    blocks = pages.withColumn("content", F.xxhash64("blocks.digest")).select(
        *design_keys, "story", "content", F.inline("blocks")
    )

    slot_keys = ["host", "region", "slot", "heading"]
    peer_counts = (
        skew_safe_join(
            blocks.select(*slot_keys, "design").distinct(),
            region_counts,
            [*design_keys, "region"],
        )
        .groupBy(*slot_keys)
        .agg(*(F.sum(name).alias(name) for name in ("peer_pages", "design_pages")))
    )
    char_count_aggs = [F.sum(name).alias(name) for name in ("n_chars", "link_chars")]
    content_stats = (
        blocks.groupBy(*slot_keys, "story", "content")
        .agg(F.expr("sum(digest >> 24) AS filling"), *char_count_aggs)
        .groupBy(*slot_keys, "filling")
        .agg(F.count("*").alias("n"), *_story_range_aggs(), *char_count_aggs)
    )
    slot_stats = content_stats.groupBy(*slot_keys).agg(
        F.expr("sum(n) AS n_pages"),
        F.expr(f"sum(if({_MULTI_STORY_PREDICATE}, n, 0)) AS n_shared"),
        *_story_range_aggs("first_story", "last_story"),
        *char_count_aggs,
    )
    return (
        skew_safe_join(slot_stats.where(_MULTI_STORY_PREDICATE), peer_counts, slot_keys)
        .where(_is_frequent_sql("peer_pages"))
        .withColumn("constant", F.expr(_CONSTANT_SLOT_PREDICATE))
    )


def _explode_regions() -> Column:
    return F.explode(F.array_distinct("blocks.region")).alias("region")


def _story_range_aggs(min_col: str = "story", max_col: str = "story") -> list[Column]:
    return [F.min(min_col).alias("first_story"), F.max(max_col).alias("last_story")]


def _extract_articles(pages: DataFrame) -> DataFrame:
    @F.arrow_udf("string")
    def apply_wrapper(
        texts: pa.Array,
        blocks: pa.Array,
        frames: pa.Array,
        template: pa.Array,
        yields: pa.Array,
    ) -> pa.Array:
        template_keys = (set(keys or ()) for keys in template.to_pylist())
        region_yields = (dict(entries or ()) for entries in yields.to_pylist())
        page_parts = (
            to_object_array(texts),
            _iter_tuple_lists(blocks, Block),
            _iter_tuple_lists(frames, Frame),
        )
        return pa.array(
            list(map(article, *page_parts, template_keys, region_yields)), pa.string()
        )

    text = apply_wrapper("texts", "blocks", "frames", "template", "yields")
    return pages.select("page_id", "url", text.alias("text"))


def _iter_tuple_lists(lists: pa.ListArray, tuple_cls: type) -> Iterator[list]:
    fields = (to_object_array(field).tolist() for field in lists.flatten().flatten())
    rows = map(tuple_cls._make, zip(*fields))
    return (list(islice(rows, length)) for length in lists.value_lengths().to_pylist())
