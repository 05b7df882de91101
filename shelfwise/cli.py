"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from shelfwise.errors import InputError, MissingTableError
from shelfwise.operators.csv_lines import number_lines
from shelfwise.operators.rating_model import SEARCH_GRID, AlsSettings
from shelfwise.plans import deliveries, shopper
from shelfwise.plans.end_to_end import STAGES, RunRequest, run_end_to_end, run_stage
from shelfwise.plans.recommend import load_offers
from shelfwise.queries import all_reports
from shelfwise.session import start_session
from shelfwise.sources import files, schemas
from shelfwise.sources.scratch import temporary_steps
from shelfwise.sources.shop import read_table
from shelfwise.sources.warehouse import BatchId, Warehouse
from shelfwise.streaming import clicks, model_refresh, prompts, reviews
from shelfwise.streaming.runner import read_feed_stream

CSV_FEEDS = {
    feed.name: feed for feed in (schemas.PRODUCTS, schemas.REVIEWS, schemas.EVENTS)
}


def _with_catalog(job_factory: Callable) -> Callable:
    return lambda df, warehouse: job_factory(
        df, warehouse.read("product_catalog"), warehouse
    )


def _with_offers(job_factory: Callable) -> Callable:
    return lambda df, warehouse: job_factory(df, load_offers(warehouse), warehouse)


# Stream name -> (input feed, factory that builds the job from the streaming DataFrame and the warehouse).
STREAMS = {
    "interactions": (
        schemas.REVIEW_LOG,
        _with_catalog(reviews.enrich_interactions_job),
    ),
    "product-stats": (schemas.REVIEW_LOG, _with_catalog(reviews.product_stats_job)),
    "dashboard-counts": (
        schemas.REVIEW_LOG,
        _with_catalog(reviews.dashboard_counts_job),
    ),
    "user-profiles": (schemas.REVIEW_LOG, _with_catalog(reviews.user_profiles_job)),
    "model-refresh": (
        schemas.REVIEW_LOG,
        _with_catalog(model_refresh.model_refresh_job),
    ),
    "click-sessions": (schemas.EVENT_LOG, clicks.click_sessions_job),
    "trending-clicks": (schemas.EVENT_LOG, _with_catalog(clicks.trending_clicks_job)),
    "assistant": (schemas.PROMPTS, _with_offers(prompts.assistant_replies_job)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On an input error, print a one-line message and return exit status 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    spark = start_session()
    try:
        with temporary_steps(spark):
            options.command(spark, options)
    except (InputError, MissingTableError) as error:
        print(f"shelfwise: {error}", file=sys.stderr)
        return 1
    return 0


def _build_run_request(options: Namespace) -> RunRequest:
    return RunRequest(
        options.input,
        options.as_of,
        grid=[AlsSettings()] if options.no_search else SEARCH_GRID,
        backfill_dates=options.backfill_dates,
        label=options.label,
        interactions_table=options.interactions,
        approximate=options.approximate,
        id_type=options.id_type,
    )


def _cmd_run(spark: SparkSession, options: Namespace) -> None:
    """Load the exports, train, recommend, answer prompts and refresh the dashboard."""
    executed_stages = run_end_to_end(
        _build_run_request(options),
        Warehouse(spark, options.output),
        options.stop_after,
    )
    print(f"Stages run: {', '.join(executed_stages) or 'none, all were finished'}")


def _cmd_stage(spark: SparkSession, options: Namespace) -> None:
    """Run a single stage again, on what the warehouse holds now."""
    run_stage(
        options.name, _build_run_request(options), Warehouse(spark, options.output)
    )


def _cmd_page(spark: SparkSession, options: Namespace) -> None:
    """Print one shopper's profile and published lists."""
    for title, section_df in shopper.build_shopper_page(
        Warehouse(spark, options.output), options.user
    ).items():
        print(title)
        section_df.show(options.rows, truncate=60)


def _cmd_ask(spark: SparkSession, options: Namespace) -> None:
    """Print the assistant's reply to one prompt."""
    print(
        shopper.generate_reply(
            Warehouse(spark, options.output), options.prompt, options.user
        )
    )


def _cmd_ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the delivered CSV files that are new, setting damaged lines aside."""
    raw_lines = spark.read.text(
        [options.input] if files.exists(spark, options.input) else []
    )
    if not raw_lines.inputFiles():
        print("No files delivered")
        return
    feed = CSV_FEEDS[options.feed]
    warehouse = Warehouse(spark, options.output)
    line_statuses = deliveries.ingest_csv_lines(
        number_lines(raw_lines), feed, warehouse, options.id_type
    )
    line_statuses.groupBy("status").count().orderBy("status").show()


def _cmd_merge_catalog(spark: SparkSession, options: Namespace) -> None:
    """Merge a Parquet delivery of product changes, and publish the resulting catalog."""
    updates = read_table(spark, options.input, schemas.PRODUCT_UPDATES.columns)
    catalog = deliveries.update_published_catalog(
        updates, Warehouse(spark, options.output)
    )
    print(f"Products on sale: {catalog.count()}")


def _cmd_add_reviews(spark: SparkSession, options: Namespace) -> None:
    """Add a Parquet delivery of reviews to the interaction history."""
    warehouse = Warehouse(spark, options.output)
    history = deliveries.interaction_history(warehouse)
    batch_id = BatchId(options.input)
    if history.has(batch_id):
        print(f"{options.input} was loaded before")
        return
    incoming_reviews = read_table(spark, options.input, schemas.REVIEWS.columns)
    added_reviews = deliveries.add_reviews(
        incoming_reviews, warehouse.read("product_catalog"), history, batch_id
    )
    print(f"Reviews added: {added_reviews.count()}")


def _cmd_stream(spark: SparkSession, options: Namespace) -> None:
    """Keep tables current from the Parquet files that arrive in a folder."""
    feed, job_factory = STREAMS[options.job]
    stream_df = read_feed_stream(
        spark, options.input, feed, options.id_type, options.max_files
    )
    job = job_factory(stream_df, Warehouse(spark, options.output))
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()


def _cmd_report(spark: SparkSession, options: Namespace) -> None:
    """Compute one report from a folder of Parquet tables."""
    result = all_reports()[options.name](spark, options.input)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(options.rows, truncate=60)


def _cmd_show(spark: SparkSession, options: Namespace) -> None:
    """Print the first rows of a warehouse table, or of the run_log."""
    warehouse = Warehouse(spark, options.output)
    df = (
        warehouse.runs.read().orderBy("started_at")
        if options.table == "run_log"
        else warehouse.read(options.table)
    )
    df.show(options.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfwise", description="Retail analytics and recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, input_help: str | None, has_warehouse: bool = True
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if input_help:
            sub.add_argument("--input", required=True, help=input_help)
        if has_warehouse:
            sub.add_argument("--output", required=True, help="the warehouse folder")
        return sub

    run = add_command("run", _cmd_run, None)
    stage = add_command("stage", _cmd_stage, None)
    run.add_argument(
        "--stop-after",
        choices=STAGES,
        help="end after this stage; a later start goes on from there",
    )
    run.add_argument("--label", default="", help="change it to redo a finished run")
    stage.add_argument("name", choices=STAGES)
    stage.set_defaults(label="")
    for sub in (run, stage):
        sub.add_argument(
            "--input",
            help="folder of CSV exports or Parquet tables; by default, what ingest has loaded",
        )
        sub.add_argument(
            "--as-of",
            required=True,
            type=date.fromisoformat,
            help="the day to measure recency to",
        )
        sub.add_argument(
            "--no-search",
            action="store_true",
            help="fit the rating model at its default setting",
        )
        sub.add_argument(
            "--backfill-dates",
            action="store_true",
            help="give undated reviews a flagged random date",
        )
        sub.add_argument(
            "--approximate",
            action="store_true",
            help="search a very large catalog approximately",
        )
        sub.add_argument(
            "--interactions",
            default="interactions",
            help="the table of reviews to work from",
        )

    page = add_command("page", _cmd_page, None)
    ask = add_command("ask", _cmd_ask, None)
    page.add_argument("user", help="the shopper's id")
    ask.add_argument("prompt")
    ask.add_argument("--user", help="the id of the shopper who asks")

    ingest = add_command("ingest", _cmd_ingest, "folder of delivered CSV files")
    ingest.add_argument("feed", choices=CSV_FEEDS)

    add_command(
        "merge-catalog", _cmd_merge_catalog, "Parquet file or folder of product changes"
    )
    add_command(
        "add-reviews",
        _cmd_add_reviews,
        "Parquet file or folder of reviews; its path names the delivery",
    )

    stream = add_command("stream", _cmd_stream, "folder in which the files arrive")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    stream.add_argument("--max-files", type=int, help="most files in one micro-batch")

    report = add_command(
        "report",
        _cmd_report,
        "folder of the shop's Parquet tables",
        has_warehouse=False,
    )
    report.add_argument(
        "name",
        choices=sorted(all_reports()),
        metavar="name",
        help="one of: %(choices)s",
    )
    report.add_argument(
        "--save-to",
        help="write the result to this new Parquet folder instead of printing it",
    )

    show = add_command("show", _cmd_show, None)
    show.add_argument("table")

    for sub in (run, stage, ingest, stream):
        sub.add_argument(
            "--id-type",
            choices=schemas.ID_TYPES,
            default="bigint",
            help="the type of the shop's ids",
        )
    for sub in (page, report, show):
        sub.add_argument("--rows", type=int, default=40, help="how many rows to print")
    return parser
