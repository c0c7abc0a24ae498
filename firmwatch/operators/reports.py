"""Run reports as text pages for a chat channel.

Each report's rows are split into pages of ``page_size`` lines.  A column's
width is the longest header or value on that page plus 2; nulls show as
``N/A``.  Rows are numbered per report with a distributed position (no
single-task window), widths are a per-page aggregate, and a page's text is
assembled from at most ``page_size + 1`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.ordering import with_position

NULL_TEXT = "N/A"


def paginate(details: DataFrame, report: str, order: list[str], columns: list[str], page_size: int = 10) -> DataFrame:
    """Pages of aligned text lines.

    ``details`` holds a ``report`` column naming the report of each row, the
    ``order`` columns (unique within a report) and the displayed ``columns``.
    Columns: report, page, lines, text.
    """
    shown = details.select(
        F.col(report).alias("report"),
        *[F.col(c) for c in order if c not in columns],
        *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)).alias(c) for c in columns],
    )
    placed = with_position(shown, [F.col("report"), *[F.col(c) for c in order]], "_pos")
    # The first position of each report is a tiny per-report aggregate.
    starts = placed.groupBy("report").agg(F.min("_pos").alias("_start"))
    idx = placed.join(F.broadcast(starts), "report").withColumn("_i", F.col("_pos") - F.col("_start"))
    paged = idx.withColumn("page", (F.col("_i") / F.lit(page_size)).cast("long") + F.lit(1))
    widths = paged.groupBy("report", "page").agg(
        *[F.greatest(F.max(F.length(c)), F.lit(len(c))).alias(f"_w_{c}") for c in columns],
        F.count(F.lit(1)).alias("lines"),
    )
    sized = paged.join(widths, ["report", "page"])
    line = F.concat(*[F.rpad(F.col(c), F.col(f"_w_{c}") + F.lit(2), " ") for c in columns])
    header = F.concat(*[F.rpad(F.lit(c), F.col(f"_w_{c}") + F.lit(2), " ") for c in columns])
    rows = sized.select("report", "page", "lines", "_i", F.rtrim(line).alias("_line"), F.rtrim(header).alias("_header"))
    return rows.groupBy("report", "page", "lines").agg(
        F.first("_header").alias("_header"),
        F.array_sort(F.collect_list(F.struct("_i", "_line"))).alias("_rows"),
    ).select(
        "report",
        "page",
        "lines",
        F.concat_ws("\n", F.col("_header"), F.array_join(F.transform("_rows", lambda r: r["_line"]), "\n")).alias("text"),
    )

