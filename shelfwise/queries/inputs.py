"""Reports on the shop's source data: CSV files, their schemas and raw table data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import csv_lines, quality
from shelfwise.plans.deliveries import ingest_csv_lines
from shelfwise.sources.schemas import EVENTS, PRODUCTS, REVIEWS, Feed
from shelfwise.sources.shop import Shop
from shelfwise.sources.warehouse import Warehouse

_FIELDS_SQL = """
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
    FROM export_lines
)"""

_FORMS_SQL = {
    "int": ("INTEGER", "-?[0-9]+"),
    "bigint": ("BIGINT", "-?[0-9]+"),
    "double": ("DOUBLE", r"-?[0-9]+(\.[0-9]+)?"),
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "timestamp_ntz": (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
    "string": ("VARCHAR", "(?s).*"),
}


def _cast_sql(expr: str, spark_type: str) -> str:
    sql_type, pattern = _FORMS_SQL[spark_type]
    year_check = (
        f"AND {expr} NOT LIKE '0000-%'" if sql_type in ("DATE", "TIMESTAMP") else ""
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') {year_check} THEN try_cast({expr} AS {sql_type}) END"


def _parsed_lines_sql(feed: Feed) -> str:
    raw_fields = {
        name: f"nullif(fields[{position}], '')"
        for position, name in enumerate(feed.columns, 1)
    }
    casts = {
        name: _cast_sql(raw_fields[name], spark_type)
        for name, spark_type in feed.types().items()
    }
    cast_failed = " OR ".join(
        f"({raw_fields[name]} IS NOT NULL AND {expr} IS NULL)"
        for name, expr in casts.items()
    )
    return f"""{_FIELDS_SQL}, judged AS (
    SELECT *, CASE WHEN fields IS NULL OR len(fields) != {len(casts)} THEN 'malformed'
                   WHEN {raw_fields[feed.key]} IS NULL OR {cast_failed} THEN 'bad_value' ELSE 'ok' END AS status
    FROM split WHERE feed = '{feed.name}' AND line_no > 1
)
SELECT line_id, status, {", ".join(f"CASE WHEN status = 'ok' THEN {expr} END AS {name}" for name, expr in casts.items())}
FROM judged"""


def _read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lines = Shop(spark, data_dir).export_lines.filter(F.col("feed") == feed.name)
    parsed_lines = ingest_csv_lines(
        lines, feed, Warehouse.scratch(spark, f"delivered_{feed.name}")
    )
    return parsed_lines.select("line_id", "status", *feed.columns)


def csv_read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product CSV files, quarantine invalid lines and return each line with its parse status."""
    return _read_feed(spark, data_dir, PRODUCTS)


CSV_READ_PRODUCTS_SQL = _parsed_lines_sql(PRODUCTS)


def csv_read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review CSV files, quarantine invalid lines and return each line with its parse status."""
    return _read_feed(spark, data_dir, REVIEWS)


CSV_READ_REVIEWS_SQL = _parsed_lines_sql(REVIEWS)


def csv_read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the click CSV files, quarantine invalid lines and return each line with its parse status."""
    return _read_feed(spark, data_dir, EVENTS)


CSV_READ_EVENTS_SQL = _parsed_lines_sql(EVENTS)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema, showing where invalid values make numeric columns fall back to string."""
    return csv_lines.infer_schemas(Shop(spark, data_dir).export_lines)


CSV_SCHEMA_INFERENCE_SQL = f"""{_FIELDS_SQL}, cells AS (
    SELECT file_name, line_no, line_text, len(fields) AS width, unnest(fields) AS cell,
           generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM split
)
SELECT h.file_name, h.column_no, h.cell AS column_name,
       CASE WHEN count(v.cell) = 0 THEN 'string'
            WHEN count(v.cell) = count({_cast_sql("v.cell", "int")}) THEN 'int'
            WHEN count(v.cell) = count({_cast_sql("v.cell", "bigint")}) THEN 'bigint'
            WHEN count(v.cell) = count({_cast_sql("v.cell", "double")}) THEN 'double'
            WHEN count(v.cell) = count({_cast_sql("v.cell", "date")}) THEN 'date'
            WHEN count(v.cell) = count({_cast_sql("v.cell", "timestamp_ntz")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(v.cell) AS n_values
FROM cells h LEFT JOIN cells v
  ON v.file_name = h.file_name AND v.width = h.width AND v.column_no = h.column_no AND v.line_no > 1 AND v.cell != ''
WHERE h.line_no = 1 AND h.line_text != ''
GROUP BY h.file_name, h.column_no, h.cell"""


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw products, reviews and clicks that would be dropped on load or unusable by the models."""
    shop = Shop(spark, data_dir)
    return quality.input_quality_report(shop.products, shop.reviews, shop.events_if_any)


_LINK_CHECKS_SQL = """
    count(*) - count(user_id) AS no_user, count(*) - count(product_id) AS no_product,
    count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products)) AS unknown_product"""

INPUT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, * FROM (
    UNPIVOT (SELECT count(*) AS "rows", count(*) - count(DISTINCT {key}) AS repeated_id, {checks} FROM {table})
    ON COLUMNS(*) INTO NAME check_name VALUE n_rows)"""
    for table, key, checks in [
        (
            "products",
            "product_id",
            "count(*) FILTER (category IS NULL OR brand IS NULL OR isfinite(price) IS NOT TRUE) AS incomplete",
        ),
        (
            "reviews",
            "review_id",
            f"""count(*) FILTER (isfinite(rating) IS NOT TRUE) AS no_rating,
            count(*) - count(interaction_date) AS undated, {_LINK_CHECKS_SQL}""",
        ),
        ("shop_events", "event_id", _LINK_CHECKS_SQL),
    ]
)


def audience_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of users and clicked products, per month and overall."""
    return quality.audience_counts(Shop(spark, data_dir).events)
