"""Row-level expressions on small hand-built rows, odd values included."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from firmwatch.functions.clients import client_key
from firmwatch.functions.dates import format_ymd, parse_ymd, utc_date, utc_floor
from firmwatch.functions.errors import error_class
from firmwatch.functions.pages import listing_array_text, listing_entries, release_cells
from firmwatch.functions.text import first_line, maker_of, slug, strip_ws, uri_component


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_parse_ymd_is_strict(spark):
    values = ["2025/3/4", "2025/03/04", "2025/2/30", "2025/13/1", "2025-03-04", "25/3/4", "N/A", "", " 2025/3/4",
              "2025/3/4\n", "2024/2/29", "2025/2/29", None]
    got = [r[0] for r in one_col(spark, values).select(parse_ymd("v")).collect()]
    assert got == [date(2025, 3, 4), date(2025, 3, 4), None, None, None, None, None, None, None, None,
                   date(2024, 2, 29), None, None]


def test_format_ymd_unpadded(spark):
    df = spark.createDataFrame([(date(2026, 3, 4),), (None,)], "d date")
    assert [r[0] for r in df.select(format_ymd("d")).collect()] == ["2026/3/4", None]


def test_utc_helpers_ignore_session_zone(spark):
    # 2026-12-31 23:59:59 UTC, built from epoch seconds so no zone is involved.
    df = spark.range(1).select(F.timestamp_seconds(F.lit(1798761599)).alias("ts"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        row = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_floor("ts", 3600)).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == date(2026, 12, 31)
    assert row.h == 1798758000 * 1_000_000


def test_slug_and_maker(spark):
    df = spark.createDataFrame(
        [("MB-HD/M.2+ Pro", "INTEL Z1"), ("QX928M Cobalt Max+ /ac", "AMD X"), ("A\tB C", None)], "m string, p string"
    )
    rows = df.select(slug("m").alias("s"), maker_of("p").alias("k")).collect()
    assert [(r.s, r.k) for r in rows] == [
        ("MB-HDM.2+%20Pro", "Intel"),
        ("QX928M%20Cobalt%20Max+%20ac", "AMD"),
        ("A%20B%20C", "AMD"),
    ]


def test_uri_component_matches_encode_uri_component(spark):
    values = ["a+b@example.com", "x y!~*'()@ex.com", "é@x.io", None]
    got = [r[0] for r in one_col(spark, values).select(uri_component("v")).collect()]
    assert got == ["a%2Bb%40example.com", "x%20y!~*'()%40ex.com", "%C3%A9%40x.io", None]


def test_strip_ws_and_first_line(spark):
    values = ["  a b \t", " x　", "  line one  \nline two", None]
    df = one_col(spark, values)
    assert [r[0] for r in df.select(strip_ws("v")).collect()] == ["a b", "x", "line one  \nline two", None]
    assert [r[0] for r in df.select(first_line("v")).collect()] == ["a b", "x", "line one", None]


@pytest.mark.parametrize(
    "error,expected",
    [
        ("page.waitForSelector: Timeout 30000ms exceeded.", "timeout exceeded"),
        ("page.goto: net::ERR_TOO_MANY_REDIRECTS at x", "too many redirects"),
        ("page.goto: net::ERR_NAME_NOT_RESOLVED at x", "DNS error/link dead"),
        ("Version or date information not found.", "table data missing"),
        ("page.waitForSelector: Target page, context or browser has been closed", "content check failed"),
        ("  net::ERR_HTTP2_PROTOCOL_ERROR  \nmore", "unexpected error: net::ERR_HTTP2_PROTOCOL_ERROR..."),
        ("x" * 80, "unexpected error: " + "x" * 50 + "..."),
        (None, None),
    ],
)
def test_error_classes(spark, error, expected):
    assert one_col(spark, [error]).select(error_class("v")).first()[0] == expected


def test_client_key(spark):
    values = ["192.0.2.7:5050", "[2001:db8::1]:443", "::ffff:192.0.2.7", "198.51.100.1", None, "junk:12"]
    got = [r[0] for r in one_col(spark, values).select(client_key("v")).collect()]
    assert got == ["192.0.2.7", "2001:db8::1", "::ffff:192.0.2.7", "198.51.100.1", None, "junk:12"]


PAGE = (
    "<table><tr><th>Other</th></tr><tr><td>decoy</td></tr></table>"
    "<table><thead><tr><th>Version</th><th>Date</th></tr></thead>"
    "<tbody><tr><td> <b>2.11</b> </td><td>2024/1/30</td></tr>"
    "<tr><td>0.9</td><td>2020/1/1</td></tr></tbody></table>"
)


@pytest.mark.parametrize(
    "html,version,date_text",
    [
        (PAGE, "2.11", "2024/1/30"),
        (PAGE.replace("<tbody>", "").replace("</tbody>", ""), "2.11", "2024/1/30"),
        (PAGE.replace("<td> <b>2.11</b> </td>", "<td>\n\t2.11&nbsp;\n</td>"), "2.11", "2024/1/30"),
        (PAGE.replace("<th>Version</th>", "<th>Version notes</th>"), None, None),
        (PAGE.replace("<td> <b>2.11</b> </td>", "<td>  </td>"), "", "2024/1/30"),
        ("<html>not found</html>", None, None),
        ("<table><tr><th>Version</th></tr></table>" + PAGE, None, None),
        (None, None, None),
    ],
)
def test_release_cells(spark, html, version, date_text):
    row = one_col(spark, [html]).select(release_cells("v").alias("c")).first().c
    assert (row.version, row.date_text) == (version, date_text)


def test_listing_parse(spark):
    html = "<script>var AllModels = [['A 1','AM5','AMD X'], ['B/2 ','am4','INTEL Y']];</script>"
    entries = one_col(spark, [html, "<html></html>", None]).select(listing_entries(listing_array_text("v"))).collect()
    assert entries[0][0] == [["A 1", "AM5", "AMD X"], ["B/2 ", "am4", "INTEL Y"]]
    assert entries[1][0] is None and entries[2][0] is None
