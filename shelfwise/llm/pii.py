"""PII detection and redaction, using only built-in Spark functions.

Validated format matches and any caller-supplied identifiers are the *seeds*. Their context words become
*patterns*, and patterns and identifiers are then bootstrapped from each other (Brin, 1998;
Agichtein and Gravano, 2000): a pattern's confidence is derived from the identifiers it matches, and
any other candidate matched by a high-confidence pattern is treated as an identifier wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import spans
from shelfwise.llm.expressions import fields, evaluate_once
from shelfwise.llm.steps import (
    broadcast_if_small,
    digest,
    materialize_for_join,
    run_with_cleanup,
)
from shelfwise.sources.scratch import materialize, materialize_with_metrics

DISCOVERED_KIND = "id"

_SPANS_TYPE = "array<struct<kind string, start int, end int>>"
_CONFIDENCE_TYPE = "decimal(7, 6)"
_CONTEXT_LENGTH = 60
_MIN_IDENTIFIER_LENGTH = 6

# Candidate identifiers: words containing a digit, "@" or "_", or space-separated groups of digits.
_IDENTIFIER_HINT_PATTERN = "[0-9@_]"
_IDENTIFIER_CHAR_PATTERN = r"[\p{L}\p{N}_@%+]"
_MENTION_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}_@%+.-])(?=[\p{{L}}%+.-]*+{_IDENTIFIER_HINT_PATTERN})"
    rf"(?:{_IDENTIFIER_CHAR_PATTERN}++|[.-]++(?={_IDENTIFIER_CHAR_PATTERN})|(?<=[0-9])[ ()]{{1,2}}(?=[0-9]))++"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.substring(digits, -position, F.lit(1))
            doubled = F.translate(digit, "0123456789", "0246813579")
            return acc + F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return evaluate_once(_extract_digits(value), passes_luhn)


class PiiFormat(NamedTuple):
    """A fixed-format PII type, defined by a required substring (``sign``), a regex and a validator."""

    kind: str
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and stack-safe on very long runs; matches are unchanged.
PII_FORMATS = (
    PiiFormat(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    PiiFormat(
        "ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4
    ),
    PiiFormat("card", "", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    PiiFormat(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds a context pattern must meet before it is used to discover new identifiers.

    It must match at least ``min_support`` distinct known identifiers. Their total confidence, divided by
    one more than the number of distinct candidates it matches, must reach ``min_confidence``. Its words must
    be adjacent to a candidate in at least a ``min_specificity`` fraction of their corpus occurrences, which
    excludes generic high-frequency words. Bootstrapping runs for at most ``iterations`` rounds.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    min_specificity: float = 0.2


def detect_pii(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row of ``docs (doc_id, text)``, including duplicates and null ids.

    A span is ``kind, start, end``, with offsets in code points. Its kind comes from ``PII_FORMATS``, or is ``id``
    for a discovered identifier. Spans are sorted by start, then by kind in that order; spans of different kinds
    may overlap. Null and empty texts have no spans.

    ``seeds (identifier)`` may list any number of free-form identifiers, such as account names. They produce
    ``id`` spans and bootstrap patterns just as format matches do. Like a discovered identifier, a seed must be a
    whole word of at least six characters with a digit, ``@`` or ``_``; other values, nulls and duplicates are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), settings, seeds).select(
        "row.doc_id", "spans"
    )


def redact_pii(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return ``docs`` with each span found by ``detect_pii`` replaced by a placeholder such as ``[EMAIL]``."""
    redacted_row = F.col("row").withField(
        "text", spans.redact_spans(F.col("row.text"), F.col("spans"))
    )
    return (
        _with_spans(docs, settings, seeds)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def find_validated_spans(text: Column) -> Column:
    """Return the ``PII_FORMATS`` matches that pass validation, as ``start, order, end, kind`` structs."""

    def find_format_spans(order: int, pii_format: PiiFormat) -> Column:
        valid_matches = F.filter(
            spans.matches(text, pii_format.pattern),
            lambda match: pii_format.is_valid(match["value"]),
        )
        valid_spans = F.transform(
            valid_matches, lambda match: _build_span(match, order, pii_format.kind)
        )
        return F.when(text.contains(pii_format.sign), valid_spans).otherwise(F.array())

    return F.concat(
        *(
            find_format_spans(order, pii_format)
            for order, pii_format in enumerate(PII_FORMATS)
        )
    )


def discover_identifiers(
    texts: DataFrame,
    mentions: DataFrame,
    settings: BootstrapSettings,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return ``(instance, confidence)`` for free-form mentions that are seeds or match a trusted pattern."""
    empty_df = texts.sparkSession.range(1).limit(0)
    pattern_cols = ["side", "words"]
    contexts = mentions.select("instance", "is_seed", F.inline("patterns")).filter(
        F.col("words") != ""
    )
    edges = materialize(
        contexts.groupBy(*pattern_cols, "instance", "is_seed").agg(
            F.count("*").alias("n_mentions")
        )
    )
    seed_confidence = F.lit(1).cast(_CONFIDENCE_TYPE)
    matched_seeds = empty_df.select(
        F.lit("").alias("instance"), seed_confidence.alias("confidence")
    )
    n_identifiers = 0
    if seeds is not None:
        matched_seeds, n_identifiers = materialize_with_metrics(
            _match_seeds(mentions, seeds).withColumn("confidence", seed_confidence),
            F.count("*"),
        )
    identifiers = matched_seeds
    ngram_counts = empty_df.selectExpr("'' AS words", "0L AS n_occurrences")
    for _ in range(settings.iterations):
        instance_confidence = F.when(F.col("is_seed"), seed_confidence).otherwise(
            F.col("confidence")
        )
        scored_patterns = (
            edges.join(identifiers, "instance", "left")
            .groupBy(*pattern_cols)
            .agg(
                (F.sum(instance_confidence) / (F.count("*") + 1))
                .cast(_CONFIDENCE_TYPE)
                .alias("confidence"),
                F.count(instance_confidence).alias("support"),
                F.sum("n_mentions").alias("n_framed"),
            )
        )
        is_confident = (F.col("confidence") >= settings.min_confidence) & (
            F.col("support") >= settings.min_support
        )
        confident_patterns = materialize(scored_patterns.filter(is_confident))
        new_ngrams = materialize_for_join(
            confident_patterns.select("words")
            .distinct()
            .join(ngram_counts, "words", "left_anti")
        )
        if not new_ngrams.isEmpty():
            ngram_counts = materialize(
                ngram_counts.union(_count_occurrences(texts, new_ngrams))
            )
        is_specific = F.col("n_framed") >= settings.min_specificity * F.col(
            "n_occurrences"
        )
        trusted_patterns = materialize_for_join(
            confident_patterns.join(ngram_counts, "words")
            .filter(is_specific)
            .select(*pattern_cols, "confidence")
        )
        accepted = (
            edges.filter(~F.col("is_seed"))
            .join(trusted_patterns, pattern_cols)
            .select(matched_seeds.columns)
        )
        accepted = (
            accepted.union(matched_seeds)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        accepted, n_accepted = materialize_with_metrics(accepted, F.count("*"))
        if n_accepted == n_identifiers:
            break
        identifiers = broadcast_if_small(accepted)
        n_identifiers = n_accepted
    return identifiers


def _match_seeds(mentions: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the distinct ``instance`` values that appear in ``seeds`` and match no validated format."""
    instances = mentions.filter(~F.col("is_seed")).select("instance").distinct()
    return instances.join(
        seeds.select(F.col("identifier").cast("string").alias("instance")).distinct(),
        "instance",
    )


def _with_spans(
    docs: DataFrame, settings: BootstrapSettings, seeds: DataFrame | None
) -> DataFrame:
    """Return each ``row`` struct with its ``spans``. Formats are validated per row; only discovered spans need a join."""
    texts, text = docs.select("text"), F.col("text")
    has_hint = text.rlike(_IDENTIFIER_HINT_PATTERN)
    join_key = digest(text).alias("key")

    def discover_spans_by_text() -> DataFrame:
        mentions_by_text = materialize(
            texts.filter(has_hint).select(
                join_key, _extract_mentions(text).alias("mentions")
            )
        )
        mentions = mentions_by_text.select("key", F.inline("mentions"))
        discovered = mentions.join(
            discover_identifiers(texts, mentions, settings, seeds),
            "instance",
            "left_semi",
        )
        span = _build_span(F.struct("start", "end"), len(PII_FORMATS), DISCOVERED_KIND)
        return discovered.groupBy("key").agg(F.collect_set(span).alias("discovered"))

    discovered_spans = broadcast_if_small(
        run_with_cleanup(docs.sparkSession, discover_spans_by_text)
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        join_key,
        F.when(has_hint, find_validated_spans(text)).alias("checked"),
    )
    sorted_spans = F.sort_array(
        F.flatten(F.array_compact(F.array("checked", "discovered")))
    )
    output_spans = F.transform(
        sorted_spans, lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    return rows.join(discovered_spans, "key", "left").select(
        "row", output_spans.cast(_SPANS_TYPE).alias("spans")
    )


def _extract_mentions(text: Column) -> Column:
    """Extract candidate identifiers with their context patterns: the one or two words on either side."""

    def build_mention(match: Column) -> Column:
        before = _normalize_text(F.right(match["before"], F.lit(_CONTEXT_LENGTH)))
        after = _normalize_text(F.left(match["after"], F.lit(_CONTEXT_LENGTH)))
        patterns = [
            F.struct(
                F.lit(side).alias("side"),
                F.regexp_extract(context, regex, 0).alias("words"),
            )
            for side, context, regex in (
                ("before", before, r"\S+$"),
                ("before", before, r"\S+ \S+$"),
                ("after", after, r"^\S+"),
                ("after", after, r"^\S+ \S+"),
            )
        ]
        start = match["start"]
        end = match["end"]
        value = match["value"]
        is_seed = F.size(find_validated_spans(value)) > 0
        return fields(
            start=start,
            end=end,
            instance=value,
            is_seed=is_seed,
            patterns=F.array(*patterns),
        )

    candidates = spans.matches(text, _MENTION_PATTERN)
    return F.transform(
        F.filter(
            candidates, lambda match: F.length(match["value"]) >= _MIN_IDENTIFIER_LENGTH
        ),
        build_mention,
    )


def _count_occurrences(texts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Count the occurrences of each unigram or bigram in ``ngrams`` across all texts."""
    tokenized = texts.select(F.split(F.lower("text"), r"\P{L}+").alias("word"))
    bigrams = tokenized.select(
        F.inline(F.arrays_zip("word", F.slice("word", 2, F.size("word")).alias("next")))
    )
    corpus_keys = bigrams.select(
        F.explode(
            F.array(F.xxhash64("word"), F.xxhash64("word", F.lit(" "), "next"))
        ).alias("key")
    )
    tokens = F.split("words", " ")
    join_key = F.when(F.size(tokens) == 1, F.xxhash64("words")).otherwise(
        F.xxhash64(tokens[0], F.lit(" "), F.get(tokens, 1))
    )
    keyed_ngrams = ngrams.withColumn("key", join_key)
    counts = corpus_keys.join(keyed_ngrams, "key", "left_semi").groupBy("key").count()
    return counts.join(keyed_ngrams, "key").select("words", "count")


def _normalize_text(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\P{L}+", " "))


def _build_span(match: Column, order: int, kind: str) -> Column:
    return fields(
        start=match["start"], order=F.lit(order), end=match["end"], kind=F.lit(kind)
    )
