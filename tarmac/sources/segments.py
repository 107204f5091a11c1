"""Splits CSV files of any size into segments that one task can hold in memory and parse on its own.

Segments end on record boundaries, and concatenating them in order reproduces the file's bytes. Line
breaks inside fields are detected with the rules in `csv_text`, so a file yields the same records
whether or not it is split, even if it contains unbalanced quotes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from tarmac.operators import running
from tarmac.operators.keys import skew_safe_join
from tarmac.sources.csv_text import closes_quotes, ends_in_quotes, parse_header
from tarmac.sources.scratch import materialize

SEGMENT_BYTES = 16 << 20


def as_single_segments(files: DataFrame) -> DataFrame:
    """Add `segment` 0 and the parsed `header` to files whose `content` fits in one segment."""
    content = col("content").cast("binary")
    return files.withColumns({"segment": lit(0), "header": parse_header(content)})


def split_into_segments(lines: DataFrame) -> DataFrame:
    """Group the output of `ExportFolder.lines` into numbered segments with the file's `header`."""
    line = col("line")
    line_metrics = {
        "serial": monotonically_increasing_id(),
        "size": octet_length(line) + 1,
        "opens": ends_in_quotes(line, starts_in_quotes=False),
        "stays_open": ends_in_quotes(line, starts_in_quotes=True),
        "closes": closes_quotes(line).cast("int"),
    }
    toggles_quote_state = (col("opens") & ~col("stays_open")).cast("int")
    running_totals = {
        "end": running.total("size"),
        "flips_so_far": running.total("flips"),
        "closes_so_far": running.total("closes"),
    }
    lines_with_offsets = materialize(
        running.add_running_aggregates(
            lines.withColumns(line_metrics).withColumn("flips", toggles_quote_state),
            ["file_path"],
            col("split"),
            ["serial"],
            running_totals,
            overall={"last_end": "end", "all_closes": "closes_so_far"},
        )
    )

    # The text reader strips the byte order mark and does not report whether the file has a trailing
    # newline. Infer both from the file size.
    size_diff = col("file_size") - col("last_end")
    is_first = col("end") == col("size")
    is_last = col("end") == col("last_end")
    raw_line = concat(
        when(is_first & (size_diff > 0), "\N{BYTE ORDER MARK}").otherwise(""),
        "line",
        when(is_last & size_diff.isin(-1, 2), "").otherwise("\n"),
    )
    block_index = floor((col("end") - col("size")) / SEGMENT_BYTES)
    flagged_lines = _mark_record_starts(lines_with_offsets, block_index)
    segmented_lines = running.add_running_aggregates(
        flagged_lines.withColumns(
            {"segment": when(col("starts_record"), block_index), "line": raw_line}
        ),
        ["file_path"],
        block_index,
        ["end"],
        {"segment": running.running_max("segment")},
    )
    sorted_lines = sort_array(collect_list(struct("end", "line")))["line"]
    segments = materialize(
        segmented_lines.groupBy(
            "file_path", "feed", "snapshot_date", "delivered_at", "segment"
        ).agg(array_join(sorted_lines, "").cast("binary").alias("content"))
    )
    headers = as_single_segments(segments.filter("segment = 0")).select(
        "file_path", "header"
    )
    return skew_safe_join(segments, headers, ["file_path"])


def _mark_record_starts(
    lines_with_offsets: DataFrame, block_index: Column
) -> DataFrame:
    """Add `starts_record`, which is false for a line that continues a quoted field.

    Each line preserves the in-quotes state, toggles it, or resets it to a fixed value. The state
    before a line is therefore determined by the last reset and the number of toggles since. A quote
    that is never closed is treated as plain text.
    """
    parity = (col("opens").cast("int") + col("flips_so_far")) % 2
    # Pack the byte offset into the high bits so that the running max picks the latest parity.
    reset_state = when(col("opens") == col("stays_open"), 2 * col("end") + parity)
    lines = running.add_running_aggregates(
        lines_with_offsets.withColumn("settled", reset_state),
        ["file_path"],
        block_index,
        ["end"],
        {"settled": running.running_max("settled")},
        inclusive=False,
    )
    in_quotes = (
        coalesce("settled", lit(0)) + col("flips_so_far") - col("flips")
    ) % 2 == 1
    has_closing_quote = col("closes_so_far") - col("closes") < col("all_closes")
    return lines.withColumn("starts_record", ~(in_quotes & has_closing_quote))
