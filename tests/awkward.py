"""Generators for small tables of mostly dirty data. All values, valid or corrupt, are synthetic.

Keys have low cardinality so that ties, duplicates and conflicts occur frequently.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta
from random import Random

from tests.support import (
    FIRST_DAY,
    as_text,
    day,
    make_file_lines,
    header,
    make_price_plan_entry,
    product,
    sale,
)
from tillhouse.schemas import COSTS, PRODUCTS, TRANS, Feed

BLANK_VALUES = [None, ""]
# One letter in two Unicode normalisation forms, and two characters that sort differently in UTF-16.
UNICODE_VALUES = ["\u00e9", "e\u0301", "\U0001f33f", "\uffee"]
SKU_IDS = [
    *BLANK_VALUES,
    " ",
    "000",
    "007",
    "7",
    " 07 ",
    "A",
    *UNICODE_VALUES,
    *"abcdefgh",
]
ORDER_IDS = [*BLANK_VALUES, "O1", *(f"o{n}" for n in range(45))]
DATE_IDS = [
    *BLANK_VALUES,
    "0",
    "2023-02-01",
    "20230230",
    *map(day, (0, 1, 6, 7, 40, 95, 364, 365, 404, 730)),
]
VALID_NUMBERS = [
    "1",
    "2",
    "3",
    "-1",
    "0",
    "1.5",
    " 1.50 ",
    "+4",
    ".5",
    "5.",
    "1e1",
    "2.5E-1",
    "120",
]
ROUNDING_CASES = ["0.00005", "-0.00005", "0.00004", "1.23456789"]
INVALID_NUMBERS = [
    " ",
    "-",
    ".",
    "NaN",
    "Infinity",
    "1,299.00",
    "$1",
    "1d",
    "\t1",
    "١",
    "1e15",
    "1 1",
]
AMOUNTS = 3 * VALID_NUMBERS + ROUNDING_CASES + BLANK_VALUES + INVALID_NUMBERS
DOUBLES = [None, 0.0, 0.0, 1.5, 1 / 3, -2.0, 0.00005, 1.00005, 1e15, math.nan, math.inf]
TIMESTAMPS = [
    *BLANK_VALUES,
    *3 * ["2023-01-29 00:00:00", "2023-02-04 23:59:59", "2023-03-12 02:30:00"],
    "2024-02-29 12:00:00",
    "2023-02-29 12:00:00",
    "2023-01-29 24:00:00",
    "2023-01-29 10:00:60",
    "2023-1-29 10:00:00",
    "2023-01-29T10:00:00",
    "2023-01-29 10:00:00 ",
    "0000-00-00 00:00:00",
]
BAD_FIELDS = [
    "x",
    " ",
    "1.5",
    "1e2",
    "2147483648",
    " +7 ",
    "-2147483648",
    "nan",
    "-INFINITY",
    "1f",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    products = _rows(random, _random_product, 45)
    # Feed files also include existing products, so that some of their lines are no-op updates.
    feed_products = products + _rows(random, _random_product, 5)
    stored_products = [
        row for row in products if row["sku_id"] not in ("7", " 07 ", "000", "h")
    ]
    last_sales = [
        sale(sku_id=f"idle{days}", fscldt_id=day(730 - days)) for days in (0, 90, 91)
    ]
    return {
        "fact_trans": _rows(random, _random_transaction, 900) + last_sales,
        "fact_avgs": _rows(random, _random_cost, 300),
        "hier_prod": stored_products
        + [product(sku_id) for sku_id in ("idle90", "idle91", "unsold")],
        "trans_file_lines": _generate_feed_file_lines(
            random, TRANS, _random_transaction
        ),
        "avgs_file_lines": _generate_feed_file_lines(random, COSTS, _random_cost),
        "hier_file_lines": _generate_feed_file_lines(
            random, PRODUCTS, lambda r: r.choice(feed_products)
        ),
        "promo_calendar": [
            _random_price_plan_entry(random, 2**40 - n) for n in range(60)
        ],
    }


def _random_transaction(random: Random) -> dict:
    choice = random.choice
    return {
        "order_id": choice(ORDER_IDS),
        "line_id": choice([None, -1, *range(1, 12)]),
        "type": choice(
            [*BLANK_VALUES, "SALE", "exchange", *3 * ["return"], *9 * ["sale"]]
        ),
        "dt": choice(TIMESTAMPS),
        "pos_site_id": choice([*BLANK_VALUES, "WEB", "web", "ST1"]),
        "sku_id": choice(SKU_IDS),
        "fscldt_id": choice(DATE_IDS),
        "price_substate_id": choice([*BLANK_VALUES, "REG", "REG", "PRM", "MKD"]),
        "sales_units": choice(AMOUNTS),
        "sales_dollars": choice(AMOUNTS),
        "discount_dollars": choice(DOUBLES),
        "original_order_id": choice([*20 * BLANK_VALUES, *ORDER_IDS]),
        "original_line_id": choice(
            [*BLANK_VALUES, "1", "2", "3", "007", " 1", "1.0", "-1", "0000000001"]
        ),
    }


def _random_cost(random: Random) -> dict:
    return dict(
        zip(COSTS.names, map(random.choice, (DATE_IDS, SKU_IDS, AMOUNTS, AMOUNTS)))
    )


def _random_price_plan_entry(random: Random, entry_id: int) -> dict:
    return make_price_plan_entry(
        entry_id,
        random.choice(AMOUNTS),
        styl_id=random.choice([*BLANK_VALUES, "1", "01", "2", "Z", " z"]),
        week_start=random.choice(
            [None, *(FIRST_DAY + timedelta(n) for n in (0, 0, 1, 42))]
        ),
        price_substate_id=random.choice([*BLANK_VALUES, "REG", "reg", "PRM"]),
    )


def _random_product(random: Random) -> dict:
    labels = [
        *BLANK_VALUES,
        " ",
        "Clog",
        " clog ",
        "Red  Clog",
        "RED CLOG",
        "Crème",
        "CRÈME",
        '5" \\',
    ]
    row = {"sku_id": random.choice(SKU_IDS), "sku_label": random.choice(labels)}
    for level in ("stylclr", "styl", "subcat", "cat", "dept"):
        row[f"{level}_id"] = random.choice([*BLANK_VALUES, "1", "01", "2", "Z", "z"])
        row[f"{level}_label"] = random.choice(labels)
    return row | {
        flag: random.choice([None, -1, 0, 0, 0, 1]) for flag in PRODUCTS.names[-3:]
    }


def _rows(random: Random, make_row: Callable[[Random], dict], count: int) -> list[dict]:
    rows = [make_row(random) for _ in range(count)]
    return [*rows, *random.choices(rows, k=count // 8), *2 * [dict.fromkeys(rows[0])]]


def _generate_feed_file_lines(
    random: Random, feed: Feed, make_row: Callable[[Random], dict]
) -> list[dict]:
    def make_lines(count: int) -> list[str]:
        return [as_text(make_row(random)) for _ in range(count)]

    def make_corrupt_line() -> str:
        return as_text(
            make_row(random) | {random.choice(feed.names): random.choice(BAD_FIELDS)}
        )

    header_line, lines = header(feed), make_lines(20)
    malformed_lines = [
        "",
        " ",
        "|",
        "TRAILER|20",
        header_line,
        lines[0] + "|",
        lines[1] + lines[2],
    ]
    return [
        *make_file_lines("b_first", [header_line, *lines], arrived_day=1),
        *make_file_lines(
            "a_resent", [header_line.upper(), "", *lines, ""], arrived_day=2
        ),
        *make_file_lines(
            "c_resent_at_once",
            ["\ufeff" + header_line.replace("|", " | "), *lines],
            arrived_day=1,
        ),
        *make_file_lines(
            "d_reversed",
            ["|".join(reversed(feed.names)), *reversed(lines)],
            arrived_day=2,
        ),
        *make_file_lines(
            "e_damaged",
            [
                header_line + "|",
                *malformed_lines,
                *(make_corrupt_line() for _ in range(150)),
            ],
            3,
        ),
        *make_file_lines("f_headless", make_lines(40), arrived_day=2),
        *make_file_lines("g_only_header", [header_line]),
        *make_file_lines("h_empty_first_line", ["", *make_lines(3)]),
        *make_file_lines("i_gaps", [header_line, *make_lines(8)])[2::2],
    ]
