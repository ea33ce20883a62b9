"""Test URL allow/block rules. All hosts are fictitious."""

from __future__ import annotations

import random

from pyspark.sql.functions import spark_partition_id

from ledgermill.llm.url_filter import apply_url_rules

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_nested_rules_match_brute_force(spark, table):
    rng = random.Random(1)
    spark.conf.set("spark.sql.shuffle.partitions", "9")

    def generate_host() -> str:
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é", "𝒳"], k=rng.randint(1, 3))
        )

    def generate_path() -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [(generate_host(), generate_path()) for _ in range(1500)] + [
        ("a.ab", generate_path()) for _ in range(1000)
    ]
    pages_df = table(
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
        PAGES,
    )
    result_df = apply_url_rules(pages_df, table(rules, RULES), default="block")
    rows = result_df.withColumn("task", spark_partition_id()).collect()

    assert sorted(row.page_id for row in rows) == list(range(len(urls)))
    for row in rows:
        matching_rules = [
            (len(host + path), len(host), host + path, verdict)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, 0, None, "block")
        )[2:]
    assert len({row.task for row in rows if row.host == "a.ab"}) >= 3


def test_handles_edge_case_urls_and_rules(table):
    long_path = "/es/" + "x" * 500_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Éxample.ORG/ES/?a=/es/": (
            "www.Éxample.org",
            "/ES/",
            "org/",
            "allow",
        ),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://example.org#/es/": ("example.org", "", None, "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.net/http://b.org/": ("a.net", "/http://b.org/", "net", "block"),
        f"x://m.example.org{long_path}": (
            "m.example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    }
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("example.org", "/es/", "allow"),
        ("net", None, "block"),
        (None, "", "block"),
        ("", "", "block"),
        ("example.org", "", None),
    ]
    pages_df = table([(None, url, 7) for url in cases] * 2, f"{PAGES}, verdict int")
    result_df = apply_url_rules(pages_df, table(rules, RULES))
    rows = result_df.collect()
    assert result_df.columns == [*pages_df.columns, "host", "path", "rule"]
    assert len(rows) == 2 * len(cases) and {row["a.b"] for row in rows} == {"extra"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases


def test_handles_empty_pages_or_rules(table):
    assert (
        apply_url_rules(
            table([], PAGES), table([("org", "/", "block")], RULES)
        ).collect()
        == []
    )
    (row,) = apply_url_rules(
        table([(1, "http://a.org/")], PAGES), table([], RULES)
    ).collect()
    assert (row.rule, row.verdict) == (None, "allow")
