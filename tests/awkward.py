"""Small input tables that cover edge cases. All text, valid or malformed, is synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    CSV_HEADER,
    at,
    make_csv_line,
    make_export_file,
    make_export_lines,
    make_message,
    make_sale,
    update,
)
from vendaval.schema import SALES_COLUMNS, WALK_IN_CUSTOMER

LONG_NAME = "Kit " + "peça longa " * 14

# Typical values for each column, followed by edge cases that are sampled occasionally.
COMMON_VALUES = {
    "order_id": [f"PED-{number}" for number in range(70)] + ["PED-HOT"] * 35,
    "order_date": [
        str(date(2023, 11, 25) + timedelta(days)) for days in range(0, 400, 7)
    ],
    "customer_id": [f"CLI-{number}" for number in range(40)] + [WALK_IN_CUSTOMER] * 5,
    "customer_name": [f"Pessoa {number}" for number in range(4000)],
    "region": ["Sul", "Norte"],
    "state": ["RS", "SP"],
    "channel": ["Loja Física", "App"],
    "product_category": ["Moda", "Cama, Mesa"],
    "product_name": ["Boné", "Lençol", "Sapato", "Toalha", "Camisa", LONG_NAME],
    "quantity": ["1", "2", "3"],
    "unit_price": ["100.00", "R$ 100,00", "89,90", "10", "1000"],
    "discount_pct": ["0", "10%", "0,25"],
    "shipping_cost": ["0", "R$ 9,90"],
    "payment_status": ["paid", "paid", "pending", "cancelled"],
    "returned": ["FALSE", "FALSE", "TRUE"],
    "salesperson": ["Rui", "Inês", None],
}
EDGE_CASE_VALUES = {
    "order_id": ["ped-1", " PED-2\t", "#PED-3"],
    "order_date": [
        "2024-3-5",
        "05/03/2024",
        "31/02/2024",
        "2024-02-30",
        "1970-01-01",
        "0001-01-01",
    ]
    + ["9999-12-31", "1582-10-10", "0000-01-01", "2024-03-05 10:00"],
    "customer_id": ["cli-1", "CLI-😀", "CLI-￮"],
    "customer_name": [
        "PESSOA 1",
        'Ana "Nina", a\\b',
        "two\nlines",
        "a\r\nb",
        "a\rb",
        '"',
        "\\",
    ],
    "region": ["sul", " Sul "],
    "state": ["rs", " sp"],
    "channel": ["Loja Fisica", "Loja Física", "LOJA  FÍSICA"],
    "product_category": ["moda", "😀", "￮"],
    "product_name": [
        "BONÉ",
        "Bone",
        "Bon",
        "Bon😀",
        "Sapatos",
        "a",
        "b",
        "ab",
        LONG_NAME + "x",
    ]
    + [LONG_NAME[:64] + LONG_NAME[65:], LONG_NAME[:63] + "#" + LONG_NAME[63:]],
    "quantity": [
        "+3",
        "03",
        "0",
        "-1",
        "2.0",
        "2,00",
        "2.000",
        "dois",
        "1e2",
        "9" * 20,
    ],
    "unit_price": [
        "1,234.56",
        "R$ 1.234",
        "0",
        "0.0049996",
        "1000.000000001",
        "9.999999999",
    ]
    + ["-10", "N/A", "1.2.3", "9" * 31, "123456789012345.67"],
    "discount_pct": ["5,5%", "0,5,0%", "150%", "1", "10", "5e-2", "%", "5 %", ".5"],
    "shipping_cost": ["grátis", "-1,00"],
    "payment_status": ["PAID", " Pending", "Canceled", "refunded"],
    "returned": ["true ", "yes", "1", "não"],
    "salesperson": ["rui", "Ines"],
}


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    staging = [_random_sale(rng) for _ in range(600)]
    staging += [
        make_sale(**{column: value})
        for column, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    staging += (
        rng.choices(staging, k=30)
        + [dict.fromkeys(SALES_COLUMNS)] * 2
        + [make_sale()] * 200
    )
    return {
        "stg_sales_raw": staging,
        "sales_feed": _generate_feed(rng, staging),
        "status_updates": _generate_updates(rng),
        "sales_archive": _generate_archive(rng),
        **_generate_exports(),
    }


def _random_sale(rng: random.Random) -> dict:
    return {
        column: rng.choice(
            [*EDGE_CASE_VALUES[column], None, "", " \t"]
            if rng.random() < 0.04
            else COMMON_VALUES[column]
        )
        for column in SALES_COLUMNS
    }


def _random_timestamp(rng: random.Random) -> str:
    """Return a whole-hour timestamp near a month boundary, so ties and window edges are common."""
    return f"{at('2025-01-29') + timedelta(hours=rng.randrange(144)):%Y-%m-%d %H:%M}"


def _generate_feed(rng: random.Random, staging: list[dict]) -> list[dict]:
    records = [_random_sale(rng) for _ in range(200)] + staging[:20]
    records += [make_sale(product_category="Nova", order_date="2025-02-20")]
    records += rng.choices(records, k=40)
    feed = [
        make_message(
            number,
            _random_timestamp(rng),
            rng.choice(["app", "App", "", None]),
            **record,
        )
        for number, record in enumerate(records)
    ]
    return feed + rng.choices(feed, k=30)


def _generate_updates(rng: random.Random) -> list[dict]:
    updates = [
        update(
            number,
            changed=None if number % 20 == 0 else _random_timestamp(rng),
            received=rng.choice(
                ["2024-12-31", "2025-02-01", "2025-03-15", _random_timestamp(rng)]
            ),
            order_id=rng.choice(
                [
                    *COMMON_VALUES["order_id"],
                    *EDGE_CASE_VALUES["order_id"],
                    "PED-NEW",
                    " ",
                    None,
                ]
            ),
            payment_status=rng.choice(
                [
                    *COMMON_VALUES["payment_status"],
                    *EDGE_CASE_VALUES["payment_status"],
                    None,
                ]
            ),
            returned=rng.choice(["TRUE", "false", "yes", None, None]),
        )
        for number in range(250)
    ]
    return updates + rng.choices(updates, k=30)


def _generate_archive(rng: random.Random) -> list[dict]:
    typed_values = {
        "order_date": [date(2022, 12, 31), date(2023, 3, 1), date(2023, 10, 9)],
        "quantity": [1, 1, 2, 7, 0, -1],
        "unit_price": [
            Decimal(text) for text in ("89.9", "0.009999999", "0.0049996", "0", "-1")
        ],
        "discount_pct": [
            Decimal(text) for text in ("0", "0.5", "0.5", "1", "1.000000001", "-0.1")
        ],
        "shipping_cost": [Decimal(0), Decimal(5), Decimal(9), Decimal(-1)],
        "returned": [True, False, False],
    }
    rows = [
        _random_sale(rng)
        | {column: rng.choice([*v, *v, None]) for column, v in typed_values.items()}
        for _ in range(200)
    ]
    return rows + rows[:10] + [dict.fromkeys(SALES_COLUMNS)]


def _generate_exports() -> dict[str, list[dict]]:
    valid_line = make_csv_line()
    reordered_header = CSV_HEADER.replace(
        "quantity,unit_price", " Unit_Price ,QUANTITY"
    )
    edge_case_lines = [
        make_csv_line(unit_price='"R$ 1.234,56"', customer_name='"Ana ""Nina"", a\\"'),
        make_csv_line(
            order_id="#1",
            product_name='TV 32"',
            customer_name='a "b" c',
            salesperson="",
        ),
        make_csv_line(
            customer_id='""', state=' "RS"', customer_name='""""', salesperson="a\rb\r"
        ),
        make_csv_line(customer_name='"open'),
        make_csv_line(customer_name='"closed" early'),
        "," * 15,
        valid_line + ",extra",
        valid_line.replace(",", ";"),
    ]
    lines = [
        *make_export_lines(
            1,
            CSV_HEADER,
            valid_line,
            valid_line,
            "",
            "   ",
            "\t",
            CSV_HEADER,
            *edge_case_lines,
        ),
        *make_export_lines(
            2, "﻿" + ",".join(f'"{column}"' for column in SALES_COLUMNS), valid_line
        ),
        *make_export_lines(
            3, reordered_header, make_csv_line(quantity="5.50", unit_price="2")
        ),
        *make_export_lines(4, CSV_HEADER + ",coupon,", valid_line + ",X,", valid_line),
        *make_export_lines(5, CSV_HEADER),
        *make_export_lines(6, "", make_csv_line(order_id="under a blank header")),
        *make_export_lines(
            7, make_csv_line(order_id="without a first line"), valid_line, first=5
        ),
        *make_export_lines(8, CSV_HEADER + ",region", valid_line + ",Sul"),
        *make_export_lines(9, '"' + CSV_HEADER, valid_line),
        *make_export_lines(10, CSV_HEADER, "cut off"),
        *make_export_lines(11, CSV_HEADER, make_csv_line(order_id="resent")),
        *make_export_lines(
            12, CSV_HEADER, make_csv_line(order_id="resent at the same time")
        ),
        *make_export_lines(99, CSV_HEADER, make_csv_line(order_id="unlogged")),
    ]
    file_log = [
        make_export_file(number, f"{number}.csv", declared=1) for number in range(1, 10)
    ]
    file_log += [
        make_export_file(10, "1.csv", "2025-03-02"),
        make_export_file(13, "1.csv", "2025-03-03"),
    ]
    file_log += [
        make_export_file(11, "2.csv", "2025-03-02"),
        make_export_file(12, "2.csv", "2025-03-02", declared=2),
    ]
    return {"export_files": file_log, "export_lines": lines}
