"""Tests for URL filtering against a brute-force reference that checks every rule for every URL."""

import random
import re

import duckdb
import pytest

from chairside.llm.queries import URL_VERDICTS_SQL, url_verdicts
from chairside.llm.url_filter import classify_urls
from tests.llm.corpus import frame, uses_python_udf, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_tuples

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def reference_url_verdict(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(h + p), len(h), v, h + p)
        for h, p, v in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_matches_reference_with_many_rules_and_prefix_collisions(
    spark, as_if_large, prefix_bytes
):
    rng = random.Random(prefix_bytes)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "net"], k=rng.randint(1, 4)))

    def generate_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [f"http://{generate_host()}{generate_path()}?q=/x" for _ in range(400)] + [
        "http://a.net/x"
    ] * 200
    classified_df = classify_urls(
        frame(spark, enumerate(urls), PAGES),
        frame(spark, rules, RULES),
        prefix_bytes=prefix_bytes,
    )
    assert collect_sorted_tuples(classified_df) == [
        (n, *reference_url_verdict(url, rules)) for n, url in enumerate(urls)
    ]


def test_handles_edge_case_urls_rules_and_ties(spark):
    rules = [
        ("NET", "/", "block"),
        ("a.org", "/x", "allow"),
        ("a.org", "/x", "block"),
        ("org", "/xyz", "allow"),
    ]
    rules += [
        ("io", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
    ]
    urls = [None, "", "a.net/", "x://É.A.NET/P?a#b", "x://a.net", "x://planet/"]
    urls += ["x://a.org/xyz", "x://io?u=y://a.net/"]
    rows = [
        *enumerate(urls),
        (None, "x://b.com/"),
        (None, "x://b.com/"),
        (9, "x://" + "a." * 20_000 + "net/"),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, rows, PAGES), "host path rule verdict digest _salt"
    )
    assert collect_sorted_tuples(
        classify_urls(pages_df, frame(spark, rules, RULES), default="review"),
        "page_id",
        "rule",
        "verdict",
    ) == [
        *[(page_id, None, "review") for page_id in (None, None, 0, 1, 2)],
        (3, "net/", "block"),
        (4, None, "review"),
        (5, None, "review"),
        (6, "a.org/x", "block"),
        (7, "io", "block"),
        (9, "net/", "block"),
    ]


def test_handles_empty_inputs(spark):
    assert (
        classify_urls(
            frame(spark, [], PAGES), frame(spark, [("net", "/", "block")], RULES)
        ).count()
        == 0
    )
    classified_df = classify_urls(
        frame(spark, [(1, "x://É.NET/A#b")], PAGES), frame(spark, [], RULES)
    )
    assert collect_sorted_tuples(classified_df) == [(1, "É.net", "/A", None, "allow")]


def test_query_matches_sql_definition_without_python_udfs(spark, medium_data):
    result_df = url_verdicts(spark, medium_data)
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{medium_data}/pages.parquet'")
        assert_same_rows(
            collect_sorted_tuples(result_df),
            connection.sql(URL_VERDICTS_SQL.read_text()).fetchall(),
        )
    assert not uses_python_udf(result_df)
