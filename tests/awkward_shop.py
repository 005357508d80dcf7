"""A small synthetic retail dataset covering as many edge cases as the table schemas allow.

The data is skewed: one customer, product, invoice and day each account for about a third of sales. It also has many
ties, months without sales, a leap day, negative ids, a DST transition, and strings that differ only in case or padding.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import assign_sale_ids, make_sale

CUSTOMERS = [None, "0", "", "9", "9 ", "10", "é", *map(str, range(100, 125))]
COUNTRIES = [None, "France", "France", "France ", "france", "Spain", ""]
CATEGORIES = [None, "Gifts", "gifts", "Storage", "Seasonal"]
DESCRIPTIONS = [
    None,
    "",
    "  ",
    " candle box",
    "rosette",
    'MUG 7", "TALL"',
    "Crème brûlée dish ",
    "100% FELT",
    "x" * 600,
]
STOCK_CODES = [
    None,
    "",
    "X",
    "coupon_15",
    " 30001",
    "30001a",
    "30001 ",
    *(f"3000{i}" for i in range(10)),
]
QUANTITY_TEXTS = [
    None,
    "",
    "two",
    "1,200",
    "99999999999999",
    "-2.9",
    " 6.0 ",
    "+4",
    ".5",
    "1e2",
    "0",
    "1",
    "2",
    "3",
]
PRICE_TEXTS = [
    None,
    "NaN",
    "£3.10",
    "2,55",
    "0",
    "-1",
    "0.00004",
    "0.00005",
    "1e-03",
    ".85",
    *["1.23456", "2.5", "4"] * 5,
]
CUSTOMER_TEXTS = [
    None,
    "0",
    "0.0",
    "walk-in",
    "009",
    "9.0",
    " 9 ",
    "-5",
    "777",
    *map(str, range(100, 110)),
]
BAD_DATES = [
    None,
    "",
    "pending",
    "2/30/2024 8:00",
    "13/1/2024",
    "3/4/24 8:26",
    "2024-03-04T08:26:00",
    "2024-03-04 25:00",
]


def tables():
    rng = random.Random(7)
    return {
        "fact_sales": _make_fact_rows(rng),
        "dim_product": _make_products(rng),
        "dim_customer": _make_customers(rng),
        "raw_invoice_lines": [
            (row_id, *_make_raw_line(rng))
            for row_id in rng.sample(range(-500, 5000), 600)
        ],
        "invoice_files": _files(rng),
        "invoice_feed": _make_feed_messages(rng),
        "calendar_entries": [
            (date(2024, 2, 29), True),
            (date(2024, 12, 25), None),
            (date(2030, 1, 1), False),
        ],
        "category_rules": [
            (1, None, "box", "Last"),
            (2, 5, "CANDLE", "Lighting"),
            (3, 5, "candle b", "Tied"),
            (4, 1, "", "Empty"),
            (5, 1, None, "Null"),
            (6, 1, "ROSE", None),
            (7, 2, "0% f", "Textiles"),
            (8, 2, "BRÛLÉE", "Kitchen"),
            (9, 2, "M_G", "Wildcard"),
            (10, 9, " ", "Spaced"),
        ],
        "saved_selections": [_make_selection(rng, 5 * i - 20) for i in range(70)],
    }


def _skewed_choice(rng, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _make_selection(rng, selection_id):
    days = [
        date(2024, 2, 29),
        date(2040, 1, 1),
        *(date(2025, *day) for day in ((2, 1), (2, 28), (3, 20), (9, 9))),
    ]
    filter_values = {
        "days": [None, *days],
        "stock_codes": STOCK_CODES,
        "categories": CATEGORIES,
        "customer_ids": ["7001"] * 9 + [None] * 5 + CUSTOMERS,
        "segments": [None, "Unknown", "VIP"],
        "countries": COUNTRIES,
    }
    filters = {
        name: rng.choices(values, k=rng.randint(0, 5))
        for name, values in filter_values.items()
    }
    filters |= {
        "date_from": rng.choice(days),
        "date_to": rng.choice(days),
        "is_holiday": rng.random() < 0.5,
    }
    return {"selection_id": selection_id} | dict(
        rng.sample(sorted(filters.items()), rng.randint(0, 3))
    )


def _make_fact_rows(rng):
    calendar = [date(2022, 11, 20) + timedelta(days=offset) for offset in range(960)]
    days = [
        day for day in calendar if (day.year, day.month) not in {(2023, 8), (2024, 3)}
    ]
    days += [
        date(2023, 2, 28),
        date(2025, 2, 28),
        date(2025, 3, 19),
        date(2025, 3, 20),
        date(2024, 6, 18),
    ] * 10
    sales = []
    for order_id in range(400):
        day = _skewed_choice(rng, date(2024, 2, 29), days)
        header = {
            "customer": _skewed_choice(rng, "7001", CUSTOMERS),
            "invoice": _skewed_choice(
                rng, "500", [str(order_id), str(order_id), "500 ", ""]
            ),
            "cancelled": rng.random() < 0.15,
        }
        products = [
            _skewed_choice(rng, 1, range(-2, 16)) for _ in range(rng.randint(1, 4))
        ]
        for product in products + ([2, 3, 4, 5, 6] if rng.random() < 0.3 else []):
            line = make_sale(
                day,
                product=product,
                quantity=rng.choice([None, 0, -3, 1, 1, 1, 2, 2, 7, 12]),
                price=rng.choice(
                    ["0.001", "2.5", "2.5", "2.5001", "12.5", "250", "0", "-1"]
                ),
                country=_skewed_choice(rng, "France", COUNTRIES),
                created_at=datetime(2025, 6, 1)
                + timedelta(days=rng.choice([-9, -9, -1, 0, 3])),
                **header,
            )
            sales += [line] * rng.choice([1] * 9 + [3])
    null_amount_sale = make_sale(
        "2022-09-30", customer="900", quantity=None, country="Peru", product=40
    )
    cancelled_sale = make_sale(
        "2021-01-05", customer="901", quantity=-1, cancelled=True, country="Chile"
    )
    rng.shuffle(sales)
    return assign_sale_ids([*sales, null_amount_sale, cancelled_sale])


def _make_products(rng):
    codes = [code for code in STOCK_CODES if code and code != "30009"]
    timestamps = [
        None,
        datetime(2023, 5, 1),
        datetime(2023, 6, 1),
        datetime(2024, 1, 1),
    ]
    return [
        (
            key,
            code,
            rng.choice(DESCRIPTIONS),
            rng.choice(CATEGORIES),
            rng.choice([None, Decimal("0.001")]),
            None,
            rng.choice(timestamps),
        )
        for key, code in enumerate(codes, -1)
    ]


def _make_customers(rng):
    codes = [
        code for code in ["7001", "900", "901", *CUSTOMERS[:-5]] if code is not None
    ]
    return [
        (
            3 * key,
            code,
            rng.choice(COUNTRIES),
            rng.choice([None, "Saint-Lô ", ""]),
            rng.choice([None, "Key Account"]),
            rng.choice([None, date(2020, 5, 1)]),
            rng.choice([None, True, False]),
            None,
        )
        for key, code in enumerate(codes)
    ]


def _make_raw_line(rng):
    timestamp = datetime(2024, 3, 31, 2, 30) + timedelta(
        days=rng.randint(-40, 40) * rng.randint(0, 1)
    )
    dates = [
        f"{timestamp.month}/{timestamp.day}/{timestamp.year} 2:30",
        f" {timestamp} ",
        str(timestamp.date()),
    ]
    return (
        rng.choice([None, "", "C1", "c1", " C1", *map(str, range(30))]),
        _skewed_choice(rng, "30001", STOCK_CODES),
        rng.choice(DESCRIPTIONS),
        rng.choice(QUANTITY_TEXTS),
        rng.choice(dates * 20 + BAD_DATES),
        rng.choice(PRICE_TEXTS),
        _skewed_choice(rng, "7001", CUSTOMER_TEXTS),
        rng.choice([*COUNTRIES, "NA", " NA"]),
    )


def _files(rng):
    clean_header = [
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        "InvoiceDate",
        "UnitPrice",
        "CustomerID",
        "Country",
    ]
    messy_header = [
        " Invoice No ",
        "STOCK CODE",
        "description",
        "Quantity",
        "invoice_date",
        "Unit Price",
        "Customer ID",
        "Extra",
    ]
    contents = [",".join(clean_header).encode()]
    for _ in range(6):
        column_order = rng.sample(range(8), 8)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        header = rng.choice([clean_header, messy_header])
        writer.writerow(header[i] for i in column_order)
        for _ in range(60):
            line = _make_raw_line(rng)
            record = [line[i] for i in column_order]
            writer.writerow(
                rng.choice(
                    [record] * 12
                    + [record[:7], record[:2], [*record, ""], [*record, "x", "y"], []]
                )
            )
        contents.append(
            buffer.getvalue().rstrip(rng.choice(["", "\r\n"])).encode("latin-1")
        )
    contents += [contents[1], contents[1], contents[0], contents[6]]
    file_ids = [-3, 2, 9, 10, 11, 100, 101, 102, 103, 104, 105]
    return [
        (
            file_id,
            f"../_odd name {file_id}.gz",
            datetime(2025, 6, 1) - timedelta(seconds=file_id % 2),
            content,
        )
        for file_id, content in zip(file_ids, contents)
    ]


def _make_feed_messages(rng):
    messages = []
    for line_id in range(-20, 500):
        event_time = datetime(2025, 3, 29, 2, 30) + timedelta(
            hours=12 * rng.randint(0, 20), microseconds=rng.choice([0, 0, 1, 999_999])
        )
        delay = timedelta(
            hours=rng.choice([0, 0, 2, 2, 90]), microseconds=rng.choice([0, 1])
        )
        message = (
            line_id,
            rng.choice([None, "C1", "C2", "C3", "c1", *map(str, range(12))]),
            _skewed_choice(rng, "30001", STOCK_CODES),
            rng.choice([None, 0, -1, 1, 1, 2]),
            rng.choice([event_time] * 19 + [None]),
            rng.choice([None, Decimal(0), *[Decimal("2.5")] * 10]),
            _skewed_choice(rng, "7001", CUSTOMERS[:8]),
            rng.choice(COUNTRIES),
            event_time + delay,
        )
        messages += [message] * rng.choice([1, 1, 1, 4])
    rng.shuffle(messages)
    return messages
