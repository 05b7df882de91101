"""Schema definitions for the shop's input feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

ID = "id"
ID_TYPES = ("bigint", "string")


@dataclass(frozen=True)
class Feed:
    """The schema of an input feed. The first column is the key; ``ID`` columns are bigint or string.

    A CSV export may omit the ``optional`` columns, which default to null. CSV values may contain
    line breaks only if ``multi_line`` is set.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    multi_line: bool = False

    @property
    def key(self) -> str:
        """The name of the key column."""
        return next(iter(self.columns))

    def types(self, id_type: str = "bigint") -> dict[str, str]:
        """Map each column to its Spark type, using ``id_type`` for ID columns."""
        if id_type not in ID_TYPES:
            raise ValueError(f"id_type must be one of {ID_TYPES}, not {id_type!r}")
        return {
            name: id_type if dtype == ID else dtype
            for name, dtype in self.columns.items()
        }

    def schema(self, id_type: str = "bigint") -> str:
        """Return the schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {dtype}" for name, dtype in self.types(id_type).items()
        )


PRODUCTS = Feed(
    "products",
    {
        "product_id": ID,
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "price": "double",
    },
    multi_line=True,
)
REVIEWS = Feed(
    "reviews",
    {
        "review_id": ID,
        "user_id": ID,
        "product_id": ID,
        "rating": "double",
        "interaction_date": "date",
    },
    optional=("review_id", "interaction_date"),
)
EVENTS = Feed(
    "events",
    {
        "event_id": ID,
        "user_id": ID,
        "product_id": ID,
        "event_type": "string",
        "ts": "timestamp_ntz",
    },
    optional=("event_id", "event_type", "ts"),
)

# Unlike the CSV exports above, the shop's logs include an arrival timestamp for each row.
REVIEW_LOG = Feed(
    "reviews", {**REVIEWS.columns, "order_id": ID, "received_at": "timestamp_ntz"}
)
EVENT_LOG = Feed("shop_events", {**EVENTS.columns, "received_at": "timestamp_ntz"})
PROMPTS = Feed(
    "prompts",
    {"prompt_id": ID, "user_id": ID, "prompt": "string", "asked_at": "timestamp_ntz"},
    multi_line=True,
)
PRODUCT_UPDATES = Feed(
    "product_updates",
    {
        "update_id": "bigint",
        **PRODUCTS.columns,
        "withdrawn": "boolean",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)
EXPORT_LINES = Feed(
    "export_lines",
    {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
)
