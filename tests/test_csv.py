"""Tests for full CSV exports and line-by-line ingestion. The malformed lines are synthetic."""

import pytest
from shelfwise.operators.csv_lines import number_lines, parse_lines
from shelfwise.plans.deliveries import ingest_csv_lines
from shelfwise.sources.schemas import EVENTS, PRODUCTS, PROMPTS, REVIEWS
from shelfwise.sources.scratch import create_small_df
from shelfwise.sources.shop import Shop
from tests.comparing import assert_rows_equal


def make_event_csv_lines(spark, *file_ids):
    lines_by_file = {n: ["header", f"{n},1,2,view,", f"{n},cut off"] for n in file_ids}
    rows = [
        (f"{n}.csv", line_no, text)
        for n in file_ids
        for line_no, text in enumerate(lines_by_file[n], 1)
    ]
    return create_small_df(
        spark, rows, "file_name string, line_no int, line_text string"
    )


def test_parses_valid_product_lines_and_flags_invalid_ones(spark, awkward_shop):
    parsed = parse_lines(
        Shop(spark, awkward_shop).export_lines.filter("feed = 'products'"), PRODUCTS
    )
    assert_rows_equal(
        parsed.filter("status = 'ok' AND line_no < 10").select(*PRODUCTS.columns),
        [
            (1, 'a "b", c', "Home", " Acme ", 9.99),
            (2, None, None, None, None),
            (-(2**63), "back\\slash", None, None, -0.5),
        ],
    )
    assert_rows_equal(
        parsed.groupBy("status", "reason").count(),
        [
            ("ok", None, 4),
            ("malformed", "broken quoting", 3),
            ("malformed", "6 field(s) instead of 5", 1),
            ("malformed", "1 field(s) instead of 5", 1),
            ("bad_value", "product_id is empty", 1),
            ("bad_value", "product_id is no bigint", 5),
            ("bad_value", "price is no double", 3),
        ],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, settings, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"{n}\n" for n in range(1, 3001)))
    (tmp_path / "short.csv").write_text("1\r\n2\r\n")
    with settings({"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = number_lines(spark.read.text(str(tmp_path)))
    assert (
        lines.count()
        == lines.filter("line_no = CAST(line_text AS INT)").count()
        == 3002
    )


def test_file_ingestion_is_idempotent(spark, warehouse):
    assert ingest_csv_lines(make_event_csv_lines(spark), EVENTS, warehouse).isEmpty()
    assert (
        ingest_csv_lines(make_event_csv_lines(spark, 1), EVENTS, warehouse).count() == 2
    )
    assert ingest_csv_lines(make_event_csv_lines(spark, 1), EVENTS, warehouse).isEmpty()
    assert (
        ingest_csv_lines(make_event_csv_lines(spark, 1, 2), EVENTS, warehouse).count()
        == 2
    )
    assert_rows_equal(
        warehouse.read("delivered_events"), [(n, 1, 2, "view", None) for n in (1, 2)]
    )
    assert_rows_equal(
        warehouse.read("quarantined_events"),
        [
            (f"{n}.csv", 3, f"{n},cut off", "malformed", "2 field(s) instead of 5")
            for n in (1, 2)
        ],
    )


@pytest.mark.parametrize(
    "table", ["loaded_events_files", "delivered_events", "quarantined_events"]
)
def test_interrupted_load_recovers_on_next_run(
    spark, warehouse, crash_before_commit, table
):
    with crash_before_commit(table):
        ingest_csv_lines(make_event_csv_lines(spark, 1), EVENTS, warehouse)
    ingest_csv_lines(make_event_csv_lines(spark, 1, 2), EVENTS, warehouse)
    assert_rows_equal(
        warehouse.read("delivered_events").select("event_id"), [(1,), (2,)]
    )
    assert_rows_equal(
        warehouse.read("quarantined_events").select("file_name"),
        [("1.csv",), ("2.csv",)],
    )
