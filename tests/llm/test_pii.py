"""Format-based PII detection matches the reference regexes, and bootstrapped patterns find additional identifiers.

All addresses, numbers and account names are synthetic test data.
"""

import random
import re

import pytest

from shelfwise.llm.pii import DISCOVERED_KIND, BootstrapSettings, detect_pii, redact_pii
from shelfwise.llm.steps import BROADCAST_BYTES_CONF
from shelfwise.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_edge_case_rows, table


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def test_format_based_spans_match_reference(spark):
    rng = random.Random(7)
    parts = [
        "a@b.c",
        "_d@e.f",
        "x.y+z@mail.example.org",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0143",
        "+49 30 1234",
        "00000000000000",
    ]
    parts += [*"@.-+ 7\n😀é", " ", " "]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(12))))
        for doc_id in range(1500)
    ]
    detected = detect_pii(table(spark, rows), BootstrapSettings(iterations=0))
    assert_rows_equal(detected, [(doc_id, plain_spans(text)) for doc_id, text in rows])


CONTACT_TEXTS = [
    f"Please contact me at user{number}@example.com" for number in range(20)
]
CONTACT_TEXTS += [
    f"Please contact me at {handle}"
    for handle in ("wren_42", "otter_7", "heron_19", "vole_88")
]
LOGIN_TEXTS = [
    f"Logged in as {handle}."
    for handle in ("wren_42", "otter_7", "heron_19", "vole_88", "newt_305")
]
LOGIN_TEXTS += ["Logged in as user1@example.com", "Logged in as user2@example.com"]
OTHER_TEXTS = [
    "Ask (otter_7) about it",
    "Order 12345678 left on 2024-01-15",
    "Please contact me at noon",
]


@pytest.mark.parametrize(("iterations", "unseen"), [(1, set()), (3, {"newt_305"})])
def test_discovered_identifiers_bootstrap_new_patterns(spark, iterations, unseen):
    texts = CONTACT_TEXTS + LOGIN_TEXTS + OTHER_TEXTS
    detected = detect_pii(
        table(spark, list(enumerate(texts))), BootstrapSettings(iterations)
    ).collect()
    discovered = [
        (texts[doc_id], start, end)
        for doc_id, spans in detected
        for kind, start, end in spans
        if kind == DISCOVERED_KIND
    ]
    assert {text[start:end] for text, start, end in discovered} == {
        "wren_42",
        "otter_7",
        "heron_19",
        "vole_88",
    } | unseen
    assert (OTHER_TEXTS[0], 5, 12) in discovered


def test_seeds_are_redacted_and_bootstrap_context_patterns(spark, written_plans):
    seed_identifiers = [
        "wren_42",
        "otter_7",
        "heron_19",
        "vole_88",
        "loner_1",
        "wren_42",
        None,
        "",
        "noon",
        "user1@example.com",
    ]
    cases = [(text, "Logged in as [ID].") for text in LOGIN_TEXTS[:5]] + [
        (text, text) for text in OTHER_TEXTS[1:]
    ]
    cases += [
        ("loner_1", "[ID]"),
        (LOGIN_TEXTS[5], "Logged in as [EMAIL]"),
        (None, None),
    ]
    docs = table(spark, list(enumerate(text for text, _ in cases)))
    seeds = table(
        spark, [(identifier,) for identifier in seed_identifiers], "identifier string"
    )
    redacted = redact_pii(docs, seeds=seeds).select("doc_id", "text")
    assert_rows_equal(redacted, enumerate(expected for _, expected in cases))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_does_not_learn_patterns_from_common_words_or_duplicates(spark):
    texts = [f"the user{number}@example.com" for number in range(20)] + [
        "the cat and the dog"
    ] * 60
    texts += [
        "the model-2000",
        "mail goes to room-101",
        *["mail goes to one@example.com"] * 50,
    ]
    detected = detect_pii(table(spark, list(enumerate(texts))))
    assert_rows_equal(detected, enumerate(map(plain_spans, texts)))


def test_redaction_handles_edge_cases_without_python_udfs(
    spark, without_broadcasts, written_plans
):
    cases = [
        ("😀 a@example.com,\ufeff é 10.0.0.1", "😀 [EMAIL],\ufeff é [IP]"),
        ("x@10.0.0.1.example.com +1 202 555 0143!", "[EMAIL] [PHONE]!"),
        ("a@b.cd " * 5000, "[EMAIL] " * 5000),
        (long_text := "1" * 50_000 + " @ " + "x" * 100_000 + "+.", long_text),
    ]
    rows = [
        (None, cases[0][0]),
        *[(1, text) for text, _ in cases] * 2,
        *make_edge_case_rows(),
    ]
    expected = [
        (None, cases[0][1]),
        *[(1, text) for _, text in cases] * 2,
        *make_edge_case_rows(),
    ]
    assert_rows_equal(
        materialize(redact_pii(table(spark, rows))), table(spark, expected)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_format_only_redaction_does_not_shuffle_text(
    spark, without_broadcasts, written_plans
):
    spark.conf.set(BROADCAST_BYTES_CONF, "100")
    docs = materialize(table(spark, list(enumerate(CONTACT_TEXTS[:20]))))
    redacted = materialize(redact_pii(docs))
    assert "Exchange hashpartitioning" not in written_plans[-1]
    assert_rows_equal(redacted.select("text"), [("Please contact me at [EMAIL]",)] * 20)


def test_empty_input_returns_no_spans(spark):
    assert detect_pii(table(spark, [])).collect() == []
