"""Classification of crawl failures into the classes the daily report prints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmwatch.functions.text import first_line

# Report classes, tested in this order on the raw error text (case-sensitive substrings).
TIMEOUT = "timeout exceeded"
REDIRECTS = "too many redirects"
DNS = "DNS error/link dead"
TABLE_MISSING = "table data missing"
CONTENT_CHECK = "content check failed"
UNEXPECTED_PREFIX = "unexpected error: "


def error_class(error) -> Column:
    """Class of one error text; null for a null error."""
    e = F.col(error) if isinstance(error, str) else error
    return (
        F.when(e.isNull(), F.lit(None).cast("string"))
        .when(e.contains("Timeout") & e.contains("exceeded"), F.lit(TIMEOUT))
        .when(e.contains("ERR_TOO_MANY_REDIRECTS"), F.lit(REDIRECTS))
        .when(e.contains("net::ERR_NAME_NOT_RESOLVED"), F.lit(DNS))
        .when(e.contains("Version or date information not found"), F.lit(TABLE_MISSING))
        .when(e.contains("page.waitForSelector"), F.lit(CONTENT_CHECK))
        .otherwise(F.concat(F.lit(UNEXPECTED_PREFIX), F.substring(first_line(e), 1, 50), F.lit("...")))
    )
