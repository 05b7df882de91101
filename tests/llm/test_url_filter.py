"""Tests for longest-match URL rules and Bloom cascade exactness over its key universe. All hosts are synthetic."""

import random

from pyspark.sql import functions as F

from shelfwise.llm.bloom_cascade import check_membership, build_cascade
from shelfwise.llm.queries import URL_RULES
from shelfwise.llm.steps import digest
from shelfwise.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.comparing import assert_rows_equal
from tests.llm.corpora import table

PAGE_SCHEMA = "page_id long, url string"


def test_multilevel_cascade_is_exact_and_compact(spark):
    universe = spark.range(200_000).withColumn(
        "key", digest(F.col("id").cast("string"))
    )
    cascade = build_cascade(
        universe.filter("id % 10 = 0").select("key"), universe.select("key"), 200_000
    )
    assert (
        len(cascade) >= 4 and sum(level.words.nbytes for level in cascade) < 3 * 20_000
    )
    assert universe.filter(
        check_membership(cascade, F.array("key"))[0] != (F.col("id") % 10 == 0)
    ).isEmpty()


def test_classifies_edge_case_urls_without_a_join(spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("x\n://net/fr/\nhttp://b", "net", "/fr/\nhttp://b", "net/fr/", "block"),
        (f"ftp://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        *((url, "", "", None, "allow") for url in (None, "", "example.com/en/", "://")),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = table(spark, [(page_id, case[0]) for page_id, case in rows], PAGE_SCHEMA)
    actual = apply_url_rules(pages, table(spark, URL_RULES, RULE_SCHEMA))
    assert_rows_equal(actual, [(page_id, *case[1:]) for page_id, case in rows])
    assert "Join" not in actual._jdf.queryExecution().executedPlan().toString()


def test_multi_pass_rule_evaluation_matches_brute_force(spark):
    rng = random.Random(14)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices("abcde", k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_length)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(120)
    ] + [("e.e", "", "allow")]
    invalid_rules = [
        (None, "/", "allow"),
        ("a", "/", None),
        ("a", "/x", "maybe"),
        ("a/", "x", "allow"),
    ]
    url_parts = [generate_host_and_path(4) for _ in range(2000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in host_rules
            if path.startswith(p)
        ]
        *_, verdict, rule = max(matches, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = table(
        spark,
        [(page_id, f"http://{host}{path}") for page_id, host, path, *_ in expected],
        PAGE_SCHEMA,
    )
    assert_rows_equal(
        apply_url_rules(
            pages,
            table(spark, rules + invalid_rules, RULE_SCHEMA),
            "block",
            rules_per_pass=70,
        ),
        expected,
    )


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGE_SCHEMA), table(spark, URL_RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
    unmatched = apply_url_rules(
        table(spark, [(1, "http://a/")], PAGE_SCHEMA), table(spark, [], RULE_SCHEMA)
    )
    assert_rows_equal(unmatched, [(1, "a", "/", None, "allow")])
