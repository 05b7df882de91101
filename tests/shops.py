"""A small synthetic shop dataset with a high proportion of edge-case rows."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

FEEDS = (
    schemas.PRODUCTS,
    schemas.REVIEW_LOG,
    schemas.EVENT_LOG,
    schemas.PROMPTS,
    schemas.PRODUCT_UPDATES,
    schemas.EXPORT_LINES,
    schemas.Feed("embeddings", {"vec_id": "bigint", "embedding": "array<float>"}),
    schemas.Feed("part", {"p_partkey": "bigint", "p_name": "string"}),
)

PRODUCT_IDS = [*range(1, 39), -7, 2**62]
USER_IDS = [*range(1, 44), -3, 2**40]

# Edge-case strings: quotes, delimiters, line breaks, padding, and characters that
# sort differently by code point than by UTF-16 code unit.
NAMES = [
    '27" screen',
    "a,b",
    " padded ",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    "\t",
    "",
    "🎁",
    "＃",
    "#1",
    None,
]
CATEGORIES = [
    "Home",
    "Home",
    "Home",
    "home",
    "Home ",
    "Tech",
    "Tech",
    "Đồ",
    "",
    "Unknown",
    None,
]
BRANDS = ["Acme", "Acme", "Acme", "Bolt", "Bolt", "acme", "", "Unknown", None]
PRICES = [
    0.0,
    -4.0,
    4.0,
    9.99,
    9.99,
    12.5,
    20.0,
    31.25,
    47.0,
    900.0,
    math.nan,
    math.inf,
    None,
]
RATINGS = [
    1.0,
    2.0,
    3.0,
    4.0,
    4.0,
    5.0,
    5.0,
    5.0,
    4.5,
    0.0,
    -1.0,
    10.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]

# Synthetic shopper prompts; the fourth encodes its accent as a combining character.
PROMPTS = [
    "Anything CHEAP?",
    "hot và RẺ",
    "mua NHIỀU",
    "rẻ",
    "a photo",
    "ch eap",
    "x" * 20_000 + "hot",
    "",
    None,
]

# Synthetic CSV input files with intentionally malformed records.
CSV_FILES = {
    ("products", "p1.csv"): [
        "product_id,product_name,category,brand,price",
        '1,"a ""b"", c",Home, Acme ,9.99',
        '"2","","","",""',
        "-9223372036854775808,back\\slash,,,-0.5",
        "9223372036854775808,too large,,,1",
        '3,27" screen,Tech,Bolt,1',
        '4,"open,Tech,Bolt,1',
        '5,"closed"x,Tech,Bolt,1',
        "6,,,,1e3",
        "7,,,,$5",
        "8,,,,5.",
        " 9,,,,5",
        "+10,,,,5",
        "١١,,,,5",
        ",no id,,,5",
        "12,,,,5,",
        "",
        '13,"' + 'long ""quoted"" text, ' * 3000 + '",,,1',
        "product_id,product_name,category,brand,price",
    ],
    ("reviews", "r1.csv"): [
        "review_id,user_id,product_id,rating,interaction_date",
        "1,2147483648,3,4.5,2024-02-29",
        "2,,,,",
        "2,,,,",
        "003,2,3,10,2025-01-01",
    ],
    ("reviews", "r2.csv"): [
        '"review_id","user_id",,"rating","interaction_date"',
        "4,1,1,5,2025-02-29",
        "5,1,1,5,2025-1-1",
        "6,1,1,NaN,2025-01-01",
        "7,1,1,5,0000-01-01",
    ],
    ("events", "e1.csv"): [
        "event_id,user_id,product_id,event_type,ts",
        "1,1,1,view,2025-03-09 02:30:00",
        "2,1,,home,2025-03-09 02:30:00.000001",
        "3,1,99999999999999999999,view,2025-03-09 02:30:00",
    ],
    ("events", "e2.csv"): [
        '"broken header',
        "4,1,1,view,2025-03-09 24:00:00",
        "5,1,1,view,2025-03-09 23:59:60",
        "6,1,1,view,2025-03-09T10:00:00",
        "7,1,1,view,2025-03-09 10:00:00.1234567",
        "8,1,1,view,2025-03-09",
    ],
    ("events", "header_only.csv"): ["event_id,user_id,product_id,event_type,ts"],
    ("events", "blank.csv"): ["", "9,1,1,view,"],
}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every table with nulls, duplicates, ties, orphaned keys, and one hot user and product."""
    rng = random.Random(7)
    # The log spans the start of daylight saving time in New York.
    start = datetime(2025, 3, 8, 20)

    def sample_user_id() -> int | None:
        return USER_IDS[0] if rng.random() < 0.3 else rng.choice([*USER_IDS, None])

    def sample_product_id() -> int | None:
        return (
            PRODUCT_IDS[9]
            if rng.random() < 0.3
            else rng.choice([*PRODUCT_IDS, 999, None])
        )

    def sample_attributes() -> tuple:
        return (
            rng.choice(NAMES),
            rng.choice(CATEGORIES),
            rng.choice(BRANDS),
            rng.choice(PRICES),
        )

    def sample_timestamp() -> datetime:
        return start + timedelta(
            minutes=15 * rng.randrange(200), microseconds=rng.choice([0, 0, 0, 1])
        )

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.1 else value

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    def sample_date() -> date:
        return date(2025, 1, 1) + timedelta(days=rng.randrange(380))

    reviews = [
        (
            n,
            sample_user_id(),
            sample_product_id(),
            rng.choice(RATINGS),
            maybe_null(sample_date()),
            maybe_null(rng.randrange(60)),
            sample_timestamp(),
        )
        for n in range(-20, 600)
    ]
    # Duplicate event IDs have different payloads, so deduplication depends on arrival order.
    events = [
        (
            rng.randrange(900),
            sample_user_id(),
            sample_product_id(),
            maybe_null("view"),
            maybe_null(sample_timestamp()),
            start + timedelta(minutes=n),
        )
        for n in range(900)
    ]
    updates = [
        (
            n,
            rng.choice([*PRODUCT_IDS[:20], 500, 501]),
            *sample_attributes(),
            maybe_null(rng.random() < 0.3),
            sample_timestamp(),
            sample_timestamp(),
        )
        for n in range(80)
    ]
    vectors = [[float(rng.randint(-2, 2)) for _ in range(64)] for _ in range(30)]
    collinear_vectors = [
        [x * scale for x in vectors[0]] for scale in (1, 1, 2, 2, 4, 4, 8, -1)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        [math.nan] * 64,
        [math.inf] + [1.0] * 63,
        [None] + [1.0] * 63,
    ]
    lines = [
        (*file, line_no, text)
        for file, texts in CSV_FILES.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return {
        "products": add_duplicates(
            [(n, *sample_attributes()) for n in PRODUCT_IDS + PRODUCT_IDS[::3]]
        ),
        "reviews": add_duplicates(reviews),
        "shop_events": add_duplicates(events),
        "prompts": [
            (
                n,
                rng.choice([sample_user_id(), 777]),
                rng.choice(PROMPTS),
                sample_timestamp(),
            )
            for n in range(80)
        ],
        "product_updates": add_duplicates(updates),
        "export_lines": [(n, *line) for n, line in enumerate(lines)],
        "embeddings": list(enumerate(vectors + collinear_vectors + invalid_vectors)),
        "part": [(n, maybe_null(f"part {n}")) for n in range(5, 36)],
    }


def write_table(path: Path, feed: schemas.Feed, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the feed's schema."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in feed.types().items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_shop(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all shop tables to Parquet. Tables missing from `rows_by_table` are written empty."""
    for feed in FEEDS:
        write_table(
            output_dir / f"{feed.name}.parquet", feed, rows_by_table.get(feed.name, [])
        )
    return str(output_dir)
