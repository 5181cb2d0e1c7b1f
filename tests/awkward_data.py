"""A small edge-case dataset with nulls, duplicates, ties, boundary values and skewed keys.

All names and corrupted text are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillhouse import schemas

INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30)

NAMES = [
    "Crêpe",
    "CREPE",
    "crepe",
    "Crêpe ",
    "",
    'The "Big", One',
    "back\\slash",
    "🧺" * 255,
    "ｚ",
]
GENDERS = ["F", "Male", "Male ", ""]
VALID_PRICES = [
    "20.00$",
    "$1,299.99",
    "1.005",
    "-5.00",
    "approx. 40",
    "0",
    "7.",
    "99999999.994",
]
INVALID_PRICES = ["N/A", "1.2.3", "", None, "99999999.995", "999999999999.9999995"]
VALID_DATES = [
    "2019-03-10 02:30:00",
    "2019-11-03 01:30:00 PM",
    " 2019-12-30 1:2:3 am",
    "2021-01-01 23:59:59.999 +05:00",
    "2020-02-29 00:00:00, reprinted",
    "2000-01-01 00:00:00",
]
INVALID_DATES = [
    "2019-02-30 10:00:00",
    "2019-03-02 24:00:00",
    "2019-03-02",
    "2019-03-02T10:00:00",
    None,
]
VALID_QUANTITIES = [
    "1",
    "1",
    "2",
    "3",
    "+3",
    " 07 ",
    "0",
    "-1",
    str(INT_MAX),
    str(-INT_MAX - 1),
]
INVALID_QUANTITIES = ["7.0", "1e2", "1,000", "", None, str(INT_MAX + 1), "٣"]


def week_within_year(day: date) -> int:
    """Return the week number, where weeks start on Monday and week 1 contains 4 January."""
    jan_4 = date(day.year, 1, 4)
    return (day - (jan_4 - timedelta(days=jan_4.weekday()))).days // 7 + 1


def make_time_row(time_id, timestamp):
    day = timestamp.date()
    date_parts = (day.day, day.month, (day.month + 2) // 3, day.year)
    return (
        time_id,
        timestamp,
        *date_parts,
        week_within_year(day),
        day.isoweekday() % 7 + 1,
    )


def _choose_value(rng, defaults, alternatives, alternative_rate=0.1):
    return rng.choice(alternatives if rng.random() < alternative_rate else defaults)


def _make_product(rng, product_id):
    store_id = rng.randrange(1, 5)
    return (
        product_id,
        _choose_value(rng, NAMES, [None, "x" * 256]),
        _choose_value(rng, VALID_PRICES, INVALID_PRICES),
        _choose_value(rng, [1, 2, 3], [None], 0.05),
        rng.choice(["Acme", "Volt, Inc."]),
        _choose_value(rng, [store_id], [None], 0.05),
        f"Store {store_id % 3}",
    )


def _add_duplicates_and_null_ids(rng, rows, make_row):
    """Append exact duplicates, conflicting rows for existing IDs, and rows with null IDs."""
    conflicting = [make_row(rng, row[0]) for row in rng.sample(rows[1:], 3)]
    return [
        *rows,
        *rng.sample(rows, 5),
        *conflicting,
        make_row(rng, None),
        make_row(rng, None),
    ]


def _make_customer(rng, customer_id):
    name = _choose_value(
        rng, ["A B", " padded ", "", "🧺" * 50, 'O"Hara, J.'], [None, "x" * 51]
    )
    return (customer_id, name, _choose_value(rng, GENDERS, [None, "x" * 11]))


def _make_product_update(rng, product_id):
    return (*_make_product(rng, product_id), rng.choice([-1, 2, 3, 5, 40, 99]))


def _make_customer_update(rng, customer_id):
    return (*_make_customer(rng, customer_id), rng.choice([-1, 2, 3, 5, 40, 99]))


def _transaction(rng):
    return (
        _choose_value(rng, range(880, 1400), [None, LONG_MAX, -LONG_MAX - 1], 0.05),
        _choose_value(rng, VALID_DATES, INVALID_DATES),
        _choose_value(rng, [1] * 20 + list(range(2, 50)), [None, -1], 0.05),
        _choose_value(rng, VALID_QUANTITIES, INVALID_QUANTITIES),
        _choose_value(rng, [1] * 15 + list(range(2, 35)), [None, -1], 0.05),
        _choose_value(rng, range(20, 70), [None], 0.05),
        rng.choice([-1, 0, 2, 3, 10, 11, 40]),
    )


def _make_facts(rng):
    timestamps = [
        datetime(2018, 11, 1) + timedelta(hours=rng.randrange(10_000))
        for _ in range(60)
    ]
    timestamps += [DST_GAP_TIMESTAMP, datetime(2019, 12, 31, 23, 59, 59, 999_999)]
    line_items = []
    for _ in range(260):
        basket_key = (
            rng.choice(timestamps),
            _choose_value(rng, [1], range(2, 30), 2 / 3),
        )
        first = _choose_value(rng, [1], range(2, 40), 2 / 3)
        products = [
            *range(first, first + rng.randrange(1, 5)),
            *rng.choices([first], k=first % 2),
        ]
        line_items += [(*basket_key, product) for product in products]
    # Add skew with one basket that is far larger than the rest.
    line_items += [(timestamps[0], 1, product) for product in range(1, 70)]

    rows = []
    for order_id, (timestamp, customer, product) in enumerate(line_items, start=1):
        quantity = _choose_value(rng, [1, 1, 2, 3], [-1, -2, 0], 0.15)
        sale = quantity * rng.choice(
            [Decimal("2.50"), Decimal("2.50"), Decimal("3.33")]
        )
        rows.append(
            (
                order_id,
                timestamp,
                rng.randrange(1, 48),
                product,
                customer,
                quantity,
                sale,
            )
        )
    max_sale = Decimal("9999999999999.99")
    return [
        *rows,
        (-1, timestamps[1], 1, 2, 2, INT_MAX, max_sale),
        (-2, timestamps[1], 1, 2, 2, -INT_MAX - 1, -max_sale),
        (-3, timestamps[2], 1, 3, 3, 5, Decimal("0.00")),
    ]


def _make_csv_lines(rng, schema, rows):
    """Serialize rows as CSV lines, varying the ID format and injecting malformed lines."""

    def format_field(value):
        text = "" if value is None else str(value)
        if isinstance(value, int):
            text = _choose_value(
                rng, [text], [f"0{text}", f" +{text} ", f"{text}.0"], 0.06
            )
        needs_quotes = "," in text or '"' in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    header = ",".join(schema.fieldNames())
    lines = [",".join(map(format_field, row)) for row in rows]
    return [
        _choose_value(
            rng, [line], [header, "", "  ", "# junk", f"{line},", "1,2"], 0.08
        )
        for line in lines
    ]


def tables(seed=7):
    """Generate the rows for every table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    best_seller = (1, "Crêpe", "1.005", 1, "Acme", 1, "Store 1")
    products = [
        best_seller,
        *(_make_product(rng, product_id) for product_id in range(2, 42)),
    ]
    products = (
        _add_duplicates_and_null_ids(rng, products, _make_product) + [best_seller] * 20
    )
    customers = [
        (1, "Walk-in", ""),
        *(_make_customer(rng, customer_id) for customer_id in range(2, 32)),
    ]
    customers = _add_duplicates_and_null_ids(rng, customers, _make_customer)
    updates = _add_duplicates_and_null_ids(
        rng,
        [_make_product_update(rng, rng.randrange(2, 50)) for _ in range(70)],
        _make_product_update,
    )
    feed = [_transaction(rng) for _ in range(600)]
    feed += [
        (5000, VALID_DATES[0], 1, "1", 1, 21, rng.choice([3, 40])) for _ in range(300)
    ]
    feed.append((None, None, None, None, None, None, -5))

    days = [
        datetime(2018, 11, 20) + timedelta(days=rng.randrange(420)) for _ in range(43)
    ]
    days += [DST_GAP_TIMESTAMP, datetime(2019, 12, 30, 8, 0, 0, 500_000)]
    feed_lines = _make_csv_lines(rng, schemas.TRANSACTIONS, [row[:-1] for row in feed])
    return {
        "transaction_feed": feed,
        "product_master": products,
        "product_updates": updates,
        "customer_master": customers,
        "transaction_csv": [
            (i, feed[i][-1], line) for i, line in enumerate(feed_lines)
        ],
        "product_csv": list(
            enumerate(_make_csv_lines(rng, schemas.PRODUCT_MASTER, products))
        ),
        "customer_csv": list(
            enumerate(_make_csv_lines(rng, schemas.CUSTOMER_MASTER, customers))
        ),
        "fact_sales": _make_facts(rng),
        "dim_product": [
            (
                id_,
                rng.choice(NAMES),
                Decimal("2.50"),
                id_ % 3,
                "Acme",
                id_ % 4,
                f"Store {id_ % 3}",
            )
            for id_ in (*range(1, 36), 45, 500)
        ],
        "dim_customer": [(id_, "A B", rng.choice(GENDERS)) for id_ in range(1, 26)],
        "dim_time": [
            make_time_row(time_id, day) for time_id, day in enumerate(days, start=1)
        ],
        "customer_updates": _add_duplicates_and_null_ids(
            rng,
            [_make_customer_update(rng, rng.randrange(1, 36)) for _ in range(90)],
            _make_customer_update,
        ),
    }
