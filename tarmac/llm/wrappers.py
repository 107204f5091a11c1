"""Main text extraction from web pages using per-host wrapper induction.

Each distinct DOM structure (shape) of a host is aligned with the host's most common one, mapping
text blocks to shared slots. Text that is constant within a slot is template text. Text that varies
is content regardless of position, since an article may span several containers. Ads and comments
also vary, so they are removed only when the markup identifies them.

Alignment runs once per shape and the remaining steps are aggregations, so the pages of a large host
are never collected into one task. Induction stores and shuffles only hashes of the text.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    every,
    explode,
    flatten,
    greatest,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tarmac.llm.dom import align_trees, outline
from tarmac.llm.rows import column, map_texts, pack_columns, unpack_columns
from tarmac.llm.urls import url_host
from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import materialize

MIN_HOST_PAGES = 3
# Minimum (count, fraction) of a host's distinct pages that must contain a text to mark it as
# template. Variable slots use stricter thresholds, since articles quote and repeat each other.
CONSTANT_SLOT_THRESHOLDS = (MIN_HOST_PAGES, 0.4)
VARIABLE_SLOT_THRESHOLDS = (10, 0.8)


def induce_wrappers(
    pages_df: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Induce a wrapper for each `host` and page `shape` that contains template text.

    `template` holds hashes of (node, text) pairs. Pages with identical blocks are deduplicated per
    host, so duplicates are not mistaken for a template. Pages without a host are ignored. The
    result can be saved and applied to new pages with the same shapes.
    """

    def hash_block_text(block: Column) -> Column:
        return struct(block.node.alias("node"), xxhash64(block.text).alias("text"))

    parsed_df = pages_df.select(
        url_host(column(url)).alias("host"), _parse_outline(html).alias("outline")
    )
    outlines_df = materialize(
        parsed_df.filter("host != ''")
        .select(
            "host",
            "outline.shape",
            transform("outline.blocks", hash_block_text).alias("blocks"),
        )
        .distinct()
    ).filter("size(blocks) > 0")

    shapes_df = outlines_df.groupBy("host", "shape").count()
    most_common_shape = F.max(struct("count", "shape"))["shape"]
    hosts_df = materialize(
        shapes_df.groupBy("host")
        .agg(F.sum("count").alias("host_pages"), most_common_shape.alias("model"))
        .filter(col("host_pages") >= MIN_HOST_PAGES)
    )
    slots_df = materialize(
        _assign_slots(skew_safe_join(shapes_df, hosts_df, ["host"], "inner"))
    )
    return materialize(
        _build_wrappers(slots_df, _find_slot_constants(outlines_df, slots_df))
    )


def extract_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame | None = None,
    *,
    url: str = "url",
    html: str = "html"
) -> DataFrame:
    """Replace the `html` column with each page's main `text`.

    Boilerplate and template blocks are removed. The rest are output one per line in document order,
    with character references decoded and whitespace collapsed. Wrappers are induced from `pages_df`
    by default. Pages without a wrapper (small host or null URL) lose only the boilerplate that the
    markup identifies. Null or empty HTML yields an empty string, and duplicate rows are preserved.
    """
    if wrappers_df is None:
        wrappers_df = induce_wrappers(pages_df, url=url, html=html)
    passthrough_cols = [name for name in pages_df.columns if name != html]
    parsed_df = pack_columns(
        pages_df,
        passthrough_cols,
        host=url_host(column(url)),
        outline=_parse_outline(html),
    ).select("row", "host", xxhash64("outline.shape").alias("shape"), "outline.blocks")

    def is_content(block: Column) -> Column:
        is_template = array_contains(
            "template", xxhash64(block.node, xxhash64(block.text))
        )
        return coalesce(~is_template, lit(True))

    text = array_join(F.filter("blocks", is_content)["text"], "\n")
    return unpack_columns(
        skew_safe_join(parsed_df, wrappers_df, ["host", "shape"]).withColumn(
            "text", text
        ),
        "text",
    )


def _parse_outline(html: str) -> Column:
    schema = "shape string, blocks array<struct<node int, text string>>"
    return map_texts(
        column(html), lambda pages: [outline(page) for page in pages], schema
    )


def _assign_slots(shapes_df: DataFrame) -> DataFrame:
    """Return the per-node `slots` and `host_pages` for each `host` and hashed `shape`."""

    @arrow_udf("array<string>")
    def align_shapes(shapes: pa.Array, reference_shapes: pa.Array) -> pa.Array:
        slot_names = [
            align_trees(shape.as_py(), reference.as_py())
            for shape, reference in zip(shapes, reference_shapes)
        ]
        return pa.array(slot_names, pa.list_(pa.string()))

    return shapes_df.withColumn("slots", align_shapes("shape", "model")).select(
        "host",
        xxhash64("shape").alias("shape"),
        transform("slots", lambda name: xxhash64(name)).alias("slots"),
        "host_pages",
    )


def _find_slot_constants(outlines_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Return the template text hashes (`constants`) for each `host` and `slot`."""

    def meets_thresholds(min_pages: int, min_fraction: float) -> Column:
        return col("pages") >= greatest(
            lit(min_pages), min_fraction * col("host_pages")
        )

    def collect_frequent_texts(*thresholds: float) -> Column:
        return collect_list(when(meets_thresholds(*thresholds), col("text")))

    # Encode blocks as strings so array_distinct can use hashing. It compares structs pairwise.
    slot_text_pairs = transform(
        "blocks", lambda block: concat_ws(" ", col("slots")[block.node], block.text)
    )
    parts = split("placed", " ").cast("array<long>")
    constants = when(
        every(meets_thresholds(*CONSTANT_SLOT_THRESHOLDS)),
        collect_frequent_texts(*CONSTANT_SLOT_THRESHOLDS),
    )
    return (
        skew_safe_join(
            outlines_df.withColumn("shape", xxhash64("shape")),
            slots_df,
            ["host", "shape"],
            "inner",
        )
        .select(
            "host",
            "host_pages",
            explode(array_distinct(slot_text_pairs)).alias("placed"),
        )
        .withColumns({"slot": parts[0], "text": parts[1]})
        .groupBy("host", "host_pages", "slot", "text")
        .agg(count("*").alias("pages"))
        .groupBy("host", "slot")
        .agg(
            constants.otherwise(
                collect_frequent_texts(*VARIABLE_SLOT_THRESHOLDS)
            ).alias("constants")
        )
    )


def _build_wrappers(slots_df: DataFrame, constants_df: DataFrame) -> DataFrame:
    nodes_df = slots_df.select(
        "host", "shape", posexplode("slots").alias("node", "slot")
    )
    template_hashes = transform(
        "constants", lambda text_hash: xxhash64("node", text_hash)
    )
    return (
        skew_safe_join(nodes_df, constants_df, ["host", "slot"])
        .groupBy("host", "shape")
        .agg(flatten(collect_list(template_hashes)).alias("template"))
        .filter("size(template) > 0")
    )
