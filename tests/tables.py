"""Builders for small test input tables. All names, orders and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyline.schemas import ORDER_COLUMNS, input_columns
from tallyline.settings import DEFAULTS

SH = "SH [上海奉贤仓]"
WZC = "WZC [温州仓]"
SZC = "SZC [深圳仓]"
SHZZ = "SHZZ [上海中转仓]"
UK = "UK [英国仓]"
GSW = "GSW [古斯美西仓]"
FBA = "FBA-US"

DEFAULT_SALE = {
    "order_type": "sale",
    "platform": "amazon",
    "site": "US",
    "account": "shop",
    "warehouse": FBA,
    "order_code": "1",
    "sku": "A",
    "listed_seller": "lister",
    "developer": "dev",
    "revenue": "10",
    "item_id": "007",
    "profit": "2",
    "quantity": "1",
    "unit_cost": "4",
    "paid_at": "2024-02-10 12:00:00",
    "country": "US",
}


def make_order_line(**overrides: object) -> tuple:
    """Build an order row from ``DEFAULT_SALE`` with the given column overrides."""
    assert overrides.keys() <= DEFAULT_SALE.keys()
    return tuple({**DEFAULT_SALE, **overrides}[name] for name in ORDER_COLUMNS)


def append_input_file(
    input_dir: Path,
    table: str,
    rows: Sequence[tuple],
    columns: Sequence[str] | None = None,
) -> None:
    """Append one Parquet file to a table, storing every column as a string."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    string_columns = {
        name: pa.array(
            [None if row[index] is None else str(row[index]) for row in rows],
            pa.string(),
        )
        for index, name in enumerate(columns or input_columns(DEFAULTS)[table])
    }
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    file_name = f"{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(pa.table(string_columns), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_inputs(input_dir: Path, files: int = 1, **tables: Sequence[tuple]) -> str:
    """Write all nine input tables, splitting each order table into ``files`` files. Omitted tables are empty."""
    for table in input_columns(DEFAULTS):
        n_files = files if table.endswith("_orders") else 1
        for file_index in range(n_files):
            append_input_file(
                input_dir, table, list(tables.get(table, ()))[file_index::n_files]
            )
    return str(input_dir)


def make_edge_case_tables(lines_per_month: int = 3000) -> dict[str, list[tuple]]:
    """Generate random tables with many ties, nulls, duplicates and malformed strings.

    The data is skewed: one SKU, one account, one order and one listing each cover about a third of the
    order lines, and another large fraction are duplicates of a single line.
    """
    rng = random.Random(7)
    skus = [f"K{number:03}" for number in range(0, 360, 3)]
    edge_case_skus = [
        None,
        "",
        " ",
        "k003",
        "K003 ",
        "K03",
        "K0033",
        "K灯03",
        "K004",
        "TEST1",
        "S3148030710",
        "😀",
        "ｚ",
    ]
    person_names = [
        "Ann",
        "ANN",
        "Ann ",
        "Émile",
        "ÉMILE",
        "阿明",
        "Bo",
        "",
        None,
        "未指定",
        "未分配",
        "不做",
        "侵权",
    ]
    accounts = ["big", "Big", "small", "a,b", "rare", "", None]
    platforms = ["amazon", "ebay", "wish", "shopee"]
    warehouses = [
        SH,
        WZC,
        SZC,
        SHZZ,
        UK,
        GSW,
        FBA,
        "x-FBA-y",
        "fba",
        f"{SZC} ",
        "",
        None,
    ]
    texts = [
        "plain",
        'a "b", c',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        " padded ",
        "灯 😀",
        "#1",
        "",
        None,
    ]
    edge_case_numbers = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "1e3",
        "1,5",
        ".5",
        "5.",
        " 7 ",
        "+3",
        "-0.00",
        "0.00005",
        "1" * 19,
    ]
    edge_case_timestamps = [
        None,
        "",
        "未付款",
        "2024-02-30 10:00:00",
        "1970-01-01 00:00:00",
        "2025-02-03",
        "2024-03-10 02:30:00",
    ]

    def maybe_replace(
        value: object, alternatives: Sequence, probability: float = 0.05
    ) -> object:
        return rng.choice(alternatives) if rng.random() < probability else value

    def generate_order_line(month_start: datetime) -> tuple:
        paid_at = month_start + timedelta(
            days=rng.randint(-3, 27), hours=rng.choice([0, 0, 6, 13])
        )
        paid_at_text = rng.choice(
            [
                f"{paid_at}",
                f"{paid_at} ",
                f"{paid_at.year}/{paid_at.month}/{paid_at.day} 9:05",
                f"{paid_at:%Y%m%d}",
            ]
        )
        sku_index = int(len(skus) * rng.random() ** 2)
        listing_id = (
            "hub"
            if sku_index < 12
            else f"{(sku_index + rng.randint(0, 1)) // (1 if sku_index < 60 else 7):03}"
        )
        # Use only four bulk orders: with five, every subset of their shared SKUs would be a frequent itemset.
        bulk_order_code = maybe_replace(
            None, ["bulk"] * 6 + ["bulk2", "bulk3", "bulk4"], 0.5
        )
        return make_order_line(
            order_type=maybe_replace(
                rng.choice(["sale"] * 8 + ["refund", "resend"]), [None, "", "Refund"]
            ),
            platform=(
                "amazon"
                if bulk_order_code
                else maybe_replace(rng.choice(platforms), [None, "Amazon", "other"])
            ),
            site=maybe_replace(
                rng.choice(["UK", "US"]), ["Amazon.co.uk", "MY", "uk", "", None], 0.2
            ),
            account=maybe_replace("big", accounts, 0.7),
            warehouse=maybe_replace(FBA, warehouses, 0.7),
            order_code=bulk_order_code
            or maybe_replace(rng.randint(1, 250), [None, ""]),
            sku=maybe_replace(
                maybe_replace(skus[sku_index], skus[:1], 0.33), edge_case_skus
            ),
            listed_seller=rng.choice(texts),
            developer=rng.choice(["Di", "di", "Ed", "", None]),
            revenue=maybe_replace(
                rng.choice(["9.5", "9.50", "20", "31.25", "0", "-4", "900"]),
                edge_case_numbers,
            ),
            item_id=maybe_replace(listing_id, [None, ""]),
            profit=maybe_replace(rng.randint(-6, 8), edge_case_numbers),
            quantity=maybe_replace(
                rng.choice(["1", "2", "2.0", "0", "-1"]),
                [*edge_case_numbers, "1.5", "２", "2147483648"],
            ),
            unit_cost=maybe_replace(
                rng.choice(["3", "3.00", "3.5", "0"]), edge_case_numbers
            ),
            paid_at=maybe_replace(paid_at_text, edge_case_timestamps),
            country=rng.choice(["US", "NA", "us", "", None]),
        )

    def sample_skus(count: int) -> list:
        return [
            maybe_replace(rng.choice(skus), edge_case_skus, 0.15) for _ in range(count)
        ]

    prior_orders = [
        generate_order_line(datetime(2024, 1, 1)) for _ in range(lines_per_month)
    ]
    current_orders = [
        generate_order_line(datetime(2024, 2, 1)) for _ in range(lines_per_month)
    ]
    current_orders += (
        prior_orders[:60]
        + current_orders[:60]
        + [make_order_line(order_code="copied", sku=skus[1])] * (lines_per_month // 2)
    )
    rng.shuffle(current_orders)
    months = [
        "202311",
        "202312",
        "202401",
        "202401",
        "202402",
        "202402",
        "202403",
        "2024-02",
        "202313",
        None,
    ]
    return {
        "current_orders": current_orders,
        "prior_orders": prior_orders,
        "products": [
            (sku, *map(rng.choice, (texts, person_names, person_names)))
            for sku in skus[:110] + sample_skus(25)
        ],
        "account_owners": [
            tuple(
                map(
                    rng.choice,
                    ([*platforms, "other", None], accounts, person_names, months),
                )
            )
            for _ in range(330)
        ],
        "new_listings": [(sku,) for sku in sample_skus(40)],
        "clearance_batches": [
            ("early", "2024-02-05"),
            ("tied", "2024/2/5 0:00"),
            ("twice", "2024-02-20 06:00:00"),
            ("twice", "20240212"),
            ("off", "无"),
            ("blank", None),
            (None, "2024-02-01"),
        ],
        "clearance_items": [
            (rng.choice(["early", "tied", "twice", "off", "blank", "unlisted"]), sku)
            for sku in sample_skus(90)
        ],
        "developed": [
            (rng.choice(["本月", "上月", "下月"]), sku) for sku in sample_skus(90)
        ],
        "aged_stock": [
            (rng.choice(["其他平台", "amazon", "wish"]), sku) for sku in sample_skus(50)
        ]
        + [
            ("amazon", f"{rng.choice([FBA, SH, 'gone'])}{sku}")
            for sku in sample_skus(60)
        ],
    }
