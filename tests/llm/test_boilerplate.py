"""Tests for boilerplate removal, which drops lines based on the fraction of a host's pages that contain them."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tabmill.llm.boilerplate import drop_boilerplate, extract_host, extract_visible_text
from tests.compare import rows

PAGES_SCHEMA = "page_id long, host string, text string"


def test_detects_boilerplate_per_host(table):
    pages = [
        (1, "a", "menu\nown\n menu \nown\nhalf"),
        (2, "a", "menu\r\n\nhalf"),
        (3, "a", "menu"),
        (4, "a", None),
        (5, "lone", "menu\nmenu"),
        (6, None, "menu"),
        (None, None, "menu"),
        (7, "twin", "copy"),
        (7, "twin", "copy"),
        (8, "twin", ""),
    ]
    cleaned = drop_boilerplate(
        table(
            [(*page, 0, 0) for page in pages], f"{PAGES_SCHEMA}, lines int, n_lines int"
        )
    )
    assert cleaned.columns == [
        "page_id",
        "host",
        "text",
        "lines",
        "clean_text",
        "n_lines",
        "n_dropped",
    ]
    assert rows(cleaned.select("page_id", "clean_text", "n_lines", "n_dropped")) == [
        (1, "own\nown\nhalf", 5, 2),
        (2, "half", 2, 1),
        (3, "", 1, 1),
        (4, None, 0, 0),
        (5, "menu\nmenu", 2, 0),
        (6, "menu", 1, 0),
        (7, "", 1, 1),
        (7, "", 1, 1),
        (8, "", 0, 0),
        (None, "menu", 1, 0),
    ]


def test_handles_long_pages_with_many_boilerplate_lines(table, no_broadcasts):
    boilerplate = "\n".join(map(str, range(50_001)))
    cleaned = drop_boilerplate(
        table(
            [(key, "a", f"{boilerplate}\nend {key}") for key in range(2)], PAGES_SCHEMA
        )
    )
    assert rows(cleaned.select("clean_text", "n_dropped")) == [
        ("end 0", 50_001),
        ("end 1", 50_001),
    ]


def test_skewed_hosts_span_multiple_partitions_with_or_without_boilerplate(
    table, salted_keys
):
    menus = {"big": "menu", "plain": "", None: "menu"}
    pages = table(
        [
            (key, host, f"{menu}\nown {key}")
            for host, menu in menus.items()
            for key in range(200)
        ],
        PAGES_SCHEMA,
    )
    cleaned = drop_boilerplate(pages).withColumn("task", spark_partition_id())
    host_stats = cleaned.groupBy("host").agg(
        count("*"), F.sum("n_dropped"), count_distinct("task") > 1
    )
    assert rows(host_stats) == [
        ("big", 200, 200, True),
        ("plain", 200, 0, True),
        (None, 200, 0, True),
    ]


def test_extracts_host_and_visible_text(table):
    # The username and password are dummy test values.
    urls = [
        "HTTPS://user:pw@Sub.Example.ORG.:8080/a?b=//c",
        "//example.net#top",
        "http://[::1]/",
        "no address",
        None,
    ]
    hosts = (
        table([(url,) for url in urls], "url string")
        .select(extract_host("url"))
        .collect()
    )
    assert [row[0] for row in hosts] == [
        "sub.example.org",
        "example.net",
        "[::1]",
        None,
        None,
    ]
    html = '<title>t</title><SCRIPT>"</p>"</SCRIPT><!-- <p> --><p class="x">a <b>b</b> &amp;lt; 1 < 2<br/>c<style>open'
    assert rows(
        table([(html,)], "html string").select(extract_visible_text("html"))
    ) == [("\na b &lt; 1 < 2\nc",)]
