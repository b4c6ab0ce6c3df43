"""Builders for test source directories. All data is synthetic, including the corrupted text."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duecourse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SCHEMAS,
    SELLERS,
    TRANSLATIONS,
)

LEADS = "raw_marketing_leads"
DEALS = "raw_marketing_deals"

ARROW_SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()},
    LEADS: pa.schema(
        {"lead_id": pa.int64(), "contacted": pa.date32(), "cost": pa.float64()}
    ),
    DEALS: pa.schema(
        {"lead_id": pa.int64(), "seller_id": pa.string()}
        | {"has_company": pa.bool_(), "discount": pa.float64(), "notes": pa.string()}
    ),
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t",
    "\v",
    "\xa0",
    " São ",
    'a,"b"\\',
    "x\n",
    "y\r\n",
    "z\r",
    "📦",
]

Rows = Sequence[tuple]


def write_table(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows, given in the table's column order, as one Parquet file."""
    schema = ARROW_SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(source_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables to a directory. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        write_table(
            source_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(source_dir)


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, preserving None."""
    return None if text is None else datetime.fromisoformat(text)


def money(text: str | int | None) -> Decimal | None:
    """Convert a monetary amount to an exact Decimal, preserving None."""
    return None if text is None else Decimal(text)


def make_order(order_id, customer_id, status, purchased, delivered, promised) -> tuple:
    """Build a raw order row with null approval and carrier handover timestamps."""
    return (
        order_id,
        customer_id,
        status,
        parse_timestamp(purchased),
        None,
        None,
        parse_timestamp(delivered),
        parse_timestamp(promised),
    )


def update(
    update_id: int, day: int, order_id, status, delivered=None, promised="2023-02-10"
) -> tuple:
    """Build a February 2023 update event for an order placed by customer ``c1`` on 2023-01-01."""
    order_row = make_order(order_id, "c1", status, "2023-01-01", delivered, promised)
    return (update_id, parse_timestamp(f"2023-02-{day:02}"), *order_row)


def make_item(order_id, line_number, product_id, seller_id, price, freight=0) -> tuple:
    """Build a raw order item row with a null shipping deadline."""
    return (
        order_id,
        line_number,
        product_id,
        seller_id,
        None,
        money(price),
        money(freight),
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate a small marketplace dataset with frequent data quality issues.

    Keys are skewed: one order, product, seller, customer and person each account for a third of
    the rows referencing that entity type. Timestamps are coarse-grained to produce many ties and
    exact boundary values, and include an hour skipped by daylight saving time.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_corrupt_id(clean_id: str) -> str | None:
        dirty_ids = [
            f" {clean_id}",
            f"{clean_id}  ",
            clean_id.upper(),
            f"{clean_id}\t",
            "",
            " ",
            None,
        ]
        return choice(dirty_ids) if rng.random() < 0.12 else clean_id

    def random_foreign_key(prefix: str, count: int) -> str | None:
        index = 0 if rng.random() < 1 / 3 else rng.randrange(count + 1)
        return maybe_corrupt_id(f"{prefix}{index}")

    def generate_ids_with_duplicates(prefix: str, count: int) -> list[str | None]:
        unique_ids = [f"{prefix}{i}" for i in range(count)]
        return unique_ids + [
            maybe_corrupt_id(choice(unique_ids[1:])) for _ in range(count // 3)
        ]

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_amount() -> Decimal | None:
        cents = choice(
            [0, -500, 1001, 1002, rng.randrange(10**4), rng.randrange(10**7)]
        )
        return maybe_null(Decimal(cents) / 100)

    def random_timestamp() -> datetime:
        time_of_day = choice(
            [timedelta(), timedelta(hours=2.5), timedelta(microseconds=-1000)]
        )
        return (
            datetime(2023, 3, 12)
            + timedelta(days=15 * rng.randrange(-2, 11))
            + time_of_day
        )

    def random_order(order_id: str | None, delivered_weight: int) -> tuple:
        purchased = random_timestamp()
        other_statuses = [
            " Delivered ",
            "shipped",
            "shipped",
            "canceled",
            "UNAVAILABLE",
            "",
            None,
        ]
        status = choice(["delivered"] * delivered_weight + other_statuses)
        fulfillment_times = [
            maybe_null(purchased + timedelta(days=choice([-15, 0, 7.5, 15, 30])))
            for _ in range(4)
        ]
        if status in ("shipped", "", None) and rng.random() < 0.9:
            fulfillment_times[2] = None
        return (
            order_id,
            random_foreign_key("c", 40),
            status,
            maybe_null(purchased),
            *fulfillment_times,
        )

    def random_address() -> tuple:
        region = choice(
            [
                "AA",
                "AA",
                " bb ",
                "Cc",
                "A1",
                "éx",
                "AA\n",
                *EDGE_CASE_STRINGS[:4],
                "y\r\n",
            ]
        )
        return (maybe_null(rng.randrange(5)), choice(EDGE_CASE_STRINGS), region)

    categories = [
        "um",
        " UM ",
        "dois",
        "TRÊS",
        "quatro",
        "cinco",
        "telephony",
        " ",
        None,
    ]
    tables = {
        ORDERS: [
            make_order(
                "o0", "c0", "delivered", "2023-03-12 02:30", "2023-03-20", "2023-03-19"
            ),
            *[
                random_order(order_id, 14)
                for order_id in generate_ids_with_duplicates("o", 150)[1:]
            ],
        ],
        ITEMS: [
            (
                random_foreign_key("o", 150),
                maybe_null(rng.randrange(1, choice([3, 300]))),
            )
            + (
                random_foreign_key("p", 15),
                random_foreign_key("s", 8),
                maybe_null(random_timestamp()),
                random_amount(),
                random_amount(),
            )
            for _ in range(700)
        ],
        PAYMENTS: [
            (
                random_foreign_key("o", 150),
                choice([1, 1, 2, None]),
                choice(["card", " Card ", "wallet", "", None]),
            )
            + (maybe_null(rng.randrange(-1, 4)), random_amount())
            for _ in range(300)
        ],
        CUSTOMERS: [
            (customer_id, random_foreign_key("u", 25), *random_address())
            for customer_id in generate_ids_with_duplicates("c", 40)
        ],
        PRODUCTS: [
            (
                product_id,
                choice(categories),
                *[maybe_null(rng.randrange(-1, 9)) for _ in range(4)],
            )
            for product_id in generate_ids_with_duplicates("p", 15)
        ],
        SELLERS: [
            (seller_id, *random_address())
            for seller_id in generate_ids_with_duplicates("s", 8)
        ],
        TRANSLATIONS: [
            ("um", " Housewares"),
            ("dois", "toys"),
            (" DOIS", "watches_gifts"),
            ("três", " "),
            ("unused", "garden"),
            ("", "nameless"),
            (None, "nameless"),
        ],
        ORDER_UPDATES: [
            (3 * i, random_timestamp(), *random_order(random_foreign_key("o", 170), 5))
            for i in range(150)
        ],
        LEADS: [
            (
                maybe_null(10**12 + i),
                maybe_null(date(2023, 1, 1)),
                maybe_null(rng.random()),
            )
            for i in range(200)
        ],
        DEALS: [
            (10**12 + 20 * i, f"s{i}" if i % 3 else None, maybe_null(True), None, text)
            for i, text in enumerate(EDGE_CASE_STRINGS)
        ],
    }
    for table_name, rows in tables.items():
        if table_name != TRANSLATIONS:
            rows += rng.choices(rows, k=len(rows) // 10) + [choice(rows)] * (
                len(rows) // 4
            )
            rng.shuffle(rows)
    return tables
