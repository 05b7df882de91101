"""Line-by-line parsing of incoming CSV files, so a malformed line never affects other lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import (
    TYPE_PATTERNS,
    split_csv_fields,
    strict_cast,
    unquote_field,
)
from shelfwise.operators.ordering import with_position
from shelfwise.sources.csv_files import placed_lines
from shelfwise.sources.schemas import Feed


def number_lines(text_files: DataFrame) -> DataFrame:
    """Convert the result of ``spark.read.text`` to ``(file_name, line_no, line_text)``, with 1-based line numbers.

    A large file is read in multiple splits, and its lines are numbered consecutively across them.
    """
    numbered = with_position(
        placed_lines(text_files), ["piece", "serial"], within="file_name"
    )
    return numbered.select(
        "file_name", (F.col("position") + 1).alias("line_no"), "line_text"
    )


def parse_lines(lines: DataFrame, feed: Feed, id_type: str = "bigint") -> DataFrame:
    """Validate each non-header line against the feed's schema; append ``status``, ``reason`` and the parsed values.

    ``malformed`` means broken quoting or a wrong field count; ``bad_value`` means a missing key or a
    field that does not match its type's format. Only ``ok`` lines get values. Empty fields are null.
    """
    dtypes = feed.types(id_type)
    tokenized = lines.filter(F.col("line_no") > 1).withColumn(
        "fields", split_csv_fields(F.col("line_text"))
    )
    values = F.array(
        *(
            F.nullif(unquote_field(F.get("fields", index)), F.lit(""))
            for index in range(len(dtypes))
        )
    )
    raw_cols = {name: F.col("texts")[index] for index, name in enumerate(dtypes)}
    casts = {name: strict_cast(raw_cols[name], dtype) for name, dtype in dtypes.items()}
    typed = tokenized.withColumn("texts", values).withColumns(casts)

    parse_error = F.when(F.isnull("fields"), "broken quoting").when(
        F.size("fields") != len(dtypes),
        F.format_string(f"%d field(s) instead of {len(dtypes)}", F.size("fields")),
    )
    value_error = F.coalesce(
        F.when(raw_cols[feed.key].isNull(), f"{feed.key} is empty"),
        *(
            F.when(raw_cols[name].isNotNull() & F.isnull(name), f"{name} is no {dtype}")
            for name, dtype in dtypes.items()
        ),
    )
    validated = typed.withColumns({"damage": parse_error, "misfit": value_error})
    status = F.when(F.col("damage").isNotNull(), "malformed").when(
        F.col("misfit").isNotNull(), "bad_value"
    )
    return validated.select(
        *lines.columns,
        status.otherwise("ok").alias("status"),
        F.coalesce("damage", "misfit").alias("reason"),
        *(F.when(status.isNull(), F.col(name)).alias(name) for name in dtypes),
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column names and the narrowest type that fits all values of each column.

    Lines are aggregated by file and field count first, so a large file is reduced to a few rows
    before the header join. That join drops lines whose field count differs from the header's.
    """

    def explode_fields(rows: DataFrame) -> DataFrame:
        tokenized = rows.select(
            "file_name", split_csv_fields(F.col("line_text")).alias("fields")
        )
        exploded = tokenized.select(
            "file_name",
            F.size("fields").alias("width"),
            F.posexplode("fields").alias("place", "text"),
        )
        return exploded.withColumn("text", unquote_field(F.col("text")))

    key_cols = ["file_name", "width", "place"]
    headers = explode_fields(
        lines.filter((F.col("line_no") == 1) & (F.col("line_text") != ""))
    )
    values = explode_fields(lines.filter(F.col("line_no") > 1)).filter(
        F.col("text") != ""
    )
    narrowest_type = F.coalesce(
        *(
            F.when(
                F.every(strict_cast(F.col("text"), dtype).isNotNull()),
                dtype.removesuffix("_ntz"),
            )
            for dtype in TYPE_PATTERNS
        )
    )
    column_stats = values.groupBy(key_cols).agg(
        narrowest_type.alias("inferred_type"), F.count("*").alias("n_values")
    )
    return headers.join(column_stats, key_cols, "left").select(
        "file_name",
        (F.col("place") + 1).alias("column_no"),
        F.col("text").alias("column_name"),
        F.nvl("inferred_type", F.lit("string")).alias("inferred_type"),
        F.nvl("n_values", F.lit(0)).alias("n_values"),
    )
