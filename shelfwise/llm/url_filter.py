"""Allow or block URLs by host and path rules, without joining the pages to the rules."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import hash_bucket
from shelfwise.llm.bloom_cascade import check_membership, build_cascade
from shelfwise.llm.steps import digest
from shelfwise.sources.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 2**23,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for every row of ``pages (page_id, url)``, including duplicates.

    A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule takes precedence; ties are broken by the longer host, then block over
    allow. An unmatched URL gets a null rule and the ``default`` verdict. A URL that is null or lacks
    ``://`` has an empty host and path. Rules without a host or a known verdict are ignored, and a null
    path matches every path.

    Candidate rules are generated for each URL, and a Bloom filter cascade built over all candidates
    tests exactly which of them exist. The cascade sent to tasks takes under 8 bytes per rule. Rule sets
    larger than ``rules_per_pass`` are applied in multiple passes.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls = urls.withColumn("best", F.lit(None))
    rules = rules.select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_valid = ~F.col("host").contains("/") & F.col("path").rlike(r"^(/|\z)")
    rules = rules.filter(is_valid & F.col("verdict").isin(*VERDICTS))
    n_passes = max(math.ceil(rules.count() / rules_per_pass), 1)
    n_pages = pages.count()
    for pass_index in range(n_passes):
        rule_batch = rules.filter(hash_bucket(n_passes, "host", "path") == pass_index)
        urls = _update_best_rule(
            materialize(urls) if pass_index else urls, n_pages, rule_batch
        )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return urls.select("page_id", "host", "path", "best.rule", verdict)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return F.coalesce(
        _ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit("")
    )


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _update_best_rule(urls: DataFrame, n_pages: int, rules: DataFrame) -> DataFrame:
    shapes = (
        rules.select(_count_host_labels(), F.length("path"), "verdict")
        .distinct()
        .collect()
    )
    candidates = _candidate_rules(sorted(shapes))
    keys = F.transform(
        candidates, lambda rule: _rule_key(rule["verdict"], rule["rule"])
    )
    cascade = build_cascade(
        listed=rules.select(
            _rule_key(F.col("verdict"), F.concat("host", "path")).alias("key")
        ),
        universe=urls.select(F.explode(keys).alias("key")),
        universe_size=n_pages * len(shapes),
    )
    matching_rules = F.zip_with(check_membership(cascade, keys), candidates, F.when)
    return urls.withColumn("best", F.greatest("best", F.array_max(matching_rules)))


def _candidate_rules(shapes: list[tuple[int, int, str]]) -> Column:
    """Generate a URL's candidate rules, one per applicable shape (host label count, path length, verdict).

    Struct fields are ordered so that candidates compare by rule precedence.
    """
    columns = (F.lit([shape[i] for shape in shapes]) for i in range(3))
    shape_array = F.arrays_zip(*columns).cast(
        "array<struct<n_labels int, path_length int, verdict string>>"
    )

    def build_candidate(shape: Column) -> Column:
        host = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["n_labels"]
        )
        rule = F.concat(host, F.left("path", shape["path_length"]))
        lengths = F.length(rule).alias("length"), F.length(host).alias("host_length")
        return F.struct(*lengths, shape["verdict"].alias("verdict"), rule.alias("rule"))

    def is_applicable(shape: Column) -> Column:
        return (shape["path_length"] <= F.length("path")) & (
            shape["n_labels"] <= _count_host_labels()
        )

    return F.transform(F.filter(shape_array, is_applicable), build_candidate)


def _count_host_labels() -> Column:
    return F.octet_length("host") - F.octet_length(F.replace("host", F.lit("."))) + 1


def _rule_key(verdict: Column, rule: Column) -> Column:
    return digest(F.concat_ws(" ", verdict, rule))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
