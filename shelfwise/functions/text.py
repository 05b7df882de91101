"""Strict parsing of CSV records and field values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field: quoted with inner quotes doubled, or free of quotes and commas. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_INTEGER_PATTERN = r"-?[0-9]++"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each data type, narrowest type first.
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(?:\.[0-9]++)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?",
}


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, or return null if its quoting is malformed.

    Unlike ``from_csv``, this does not repair or trim the input, so malformed records are always detected.
    """
    terminated = F.concat(record, F.lit(","))
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquote_field(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes, if any, and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it exactly matches that type's format."""
    if data_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def join_with_commas(items: Column | str) -> Column:
    """Join an array of ids into a comma-separated string, such as ``3,17,20``."""
    array = F.col(items) if isinstance(items, str) else items
    return F.array_join(array.cast("array<string>"), ",")
