"""End-to-end tests for the CSV load pipeline and the CLI."""

from datetime import date

import pytest

from shelfwise.cli import main
from shelfwise.errors import InputError
from shelfwise.plans.load import load_and_clean
from shelfwise.plans.shopper import build_shopper_page
from shelfwise.queries import catalog, dashboard, histories
from shelfwise.queries.views import ShopViews
from tests.comparing import assert_matches_sql, assert_rows_equal

PRODUCTS_CSV = "product_id,product_name,category,brand,price\n7,Kettle,Home,Acme,10\n007,Cable,Tech,Bolt,4\n"


def test_rerun_overwrites_tables_unless_input_is_invalid(warehouse, tmp_path):
    (tmp_path / "products.csv").write_text(PRODUCTS_CSV)
    for product_id in ("7", "007"):
        (tmp_path / "reviews.csv").write_text(
            f"user_id,product_id,rating,interaction_date\n1,{product_id},5,2025-01-02\n"
        )
        load_and_clean(str(tmp_path), warehouse, id_type="string")
    (tmp_path / "reviews.csv").write_text("user_id,product_id,rating\n1,8,5\n")
    with pytest.raises(InputError, match="None of the 1 reviews has a known product"):
        load_and_clean(str(tmp_path), warehouse, id_type="string")
    cable_attrs = ("Cable", "Tech", "Bolt", 4.0)
    assert_rows_equal(
        warehouse.read("interactions"),
        [(None, "1", "007", 5.0, date(2025, 1, 2), *cable_attrs)],
    )


def test_cli_reports_missing_input_in_one_line(spark, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
                "--as-of",
                "2025-12-31",
            ]
        )
        == 1
    )
    assert capsys.readouterr().err.endswith("products.csv is missing\n")


def test_cli_ingest_and_report_commands(spark, awkward_shop, warehouse, tmp_path):
    ingest_args = [
        "ingest",
        "products",
        "--input",
        str(tmp_path / "inbox"),
        "--output",
        warehouse.folder,
    ]
    assert main(ingest_args) == 0
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "monday.csv").write_text(PRODUCTS_CSV)
    assert main(ingest_args) == main(ingest_args) == 0
    assert_rows_equal(
        warehouse.read("delivered_products").select("product_name"),
        [("Kettle",), ("Cable",)],
    )

    assert (
        main(
            [
                "report",
                "top_users",
                "--input",
                awkward_shop,
                "--save-to",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "top")), histories.TOP_USERS_SQL, awkward_shop
    )


def test_load_stage_reads_ingested_feeds(spark, warehouse, tmp_path):
    # The last line is a synthetic malformed record.
    reviews_csv = (
        "review_id,user_id,product_id,rating,interaction_date\n1,2,7,5,\n2,cut off\n"
    )
    for feed, csv_text in (("products", PRODUCTS_CSV), ("reviews", reviews_csv)):
        (tmp_path / feed).write_text(csv_text)
        assert (
            main(
                [
                    "ingest",
                    feed,
                    "--input",
                    str(tmp_path / feed),
                    "--output",
                    warehouse.folder,
                ]
            )
            == 0
        )
    assert (
        main(["stage", "load", "--output", warehouse.folder, "--as-of", "2025-12-31"])
        == 0
    )
    assert_rows_equal(
        warehouse.read("interactions"),
        [(1, 2, 7, 5.0, None, "Cable", "Tech", "Bolt", 4.0)],
    )


def test_incremental_commands_run_after_initial_parquet_load(
    spark, awkward_shop, warehouse, tmp_path
):
    def assert_cli_succeeds(*args):
        assert main([*args, "--output", warehouse.folder]) == 0

    shop = ShopViews(spark, awkward_shop)
    landing_dir = str(tmp_path / "inbox")
    shop.reviews.write.parquet(landing_dir)
    assert_cli_succeeds(
        "stage", "load", "--input", awkward_shop, "--as-of", "2025-12-31"
    )
    assert_cli_succeeds("stream", "product-stats", "--input", landing_dir)
    assert_matches_sql(
        warehouse.read("live_product_stats"), catalog.PRODUCT_STATS_SQL, awkward_shop
    )

    assert_cli_succeeds("add-reviews", "--input", landing_dir)
    assert_cli_succeeds("add-reviews", "--input", landing_dir)
    assert_cli_succeeds(
        "stage",
        "dashboard",
        "--interactions",
        "interaction_history",
        "--as-of",
        "2025-12-31",
    )
    assert_rows_equal(
        warehouse.read("interaction_total"), [(shop.interactions.distinct().count(),)]
    )

    assert_cli_succeeds(
        "merge-catalog", "--input", f"{awkward_shop}/product_updates.parquet"
    )
    assert not warehouse.read("product_catalog").subtract(shop.catalog).isEmpty()
