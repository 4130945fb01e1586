"""Small synthetic extracts covering edge cases that are rare in real data.

Includes frequent ties, hot keys with a third of the rows, duplicates, nulls, orphaned foreign keys,
negative IDs, totals that net to zero, dates centuries apart and a two-month holiday closure.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

ORDER_IDS = range(-20, 900)
HOT_CUSTOMER, HOT_PRODUCT, HOT_ORDER = 7, 3, 500

# Synthetic strings with deliberately malformed and boundary values.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "bolt",
    "bolt",
    "BOLT ",
    "x" * 50,
    "x" * 51,
    "🔧" * 25,
    "🔧" * 26,
]
EDGE_CASE_NAMES += ['a"\tb\nc']
EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    "",
    " 20140105",
    "20140105\n",
    "2014015",
    "20140229",
    "17521231",
]
EDGE_CASE_DATE_STRINGS += ["00000000", "２０１４０１０５", "+0140105", "2014-1-5"]
EDGE_CASE_DATE_STRINGS += ["17530101", "20120229", "24001231"]

_LARGE_ORDERS = (800, 802)
_TOTALS = ["0", "100", "-100", "33.3333", "0.0001", "-7.5", "98765432.1234"]
_TIMESTAMPS = [
    datetime(2010, 1, 1),
    datetime(2012, 5, 5, 5, 5, 5, 5),
    datetime(2012, 5, 5, 5, 5, 5, 6),
]


def generate_edge_case_tables(seed=1):
    """Return generated rows for each extract, keyed by table name."""
    rng = random.Random(seed)
    orders = [_random_order(rng, order_id) for order_id in ORDER_IDS]
    tables = {
        "territories": [
            (
                territory_id,
                rng.choice(EDGE_CASE_NAMES),
                rng.choice([None, "XA", "xa", "XA-1", "🔧🔧"]),
                _TIMESTAMPS[0],
            )
            for territory_id in range(1, 9)
        ],
        "customers": [
            (
                rng.randint(-2, 42),
                rng.choice([None, 1, 2, 3, 4, 99]),
                rng.choice(_TIMESTAMPS),
            )
            for _ in range(110)
        ],
        "products": [
            (product_id, rng.choice(EDGE_CASE_NAMES), _TIMESTAMPS[0])
            for product_id in range(-1, 110)
        ],
        "sales_orders": orders,
        "order_lines": [_random_order_line(rng, line_id) for line_id in range(2500)],
        "payment_corrections": [_correction(rng, i, orders) for i in range(400)],
        "order_entries": [
            _random_order_entry(rng, i * 300_007 - 10**6) for i in range(-3, 12)
        ]
        + [_random_order_entry(rng, i) for i in range(150)],
    }
    tables_with_duplicates = {
        name: _add_duplicates(rng, rows) for name, rows in tables.items()
    }
    holiday_changes = _add_duplicates(
        rng, [_random_holiday_change(rng, i) for i in range(120)]
    )
    return tables_with_duplicates | {
        "holidays": _holidays(),
        "holiday_changes": holiday_changes,
    }


def _holidays():
    closure_dates = [
        date(2012, 11, 20) + timedelta(days=offset) for offset in range(60)
    ]
    single_day_holidays = [
        date(2011, 6, 30),
        date(2011, 6, 30),
        date(2014, 6, 13),
        date(2014, 6, 14),
    ]
    return list(
        enumerate(
            [
                None,
                *closure_dates,
                *single_day_holidays,
                date(1969, 12, 31),
                date(1970, 1, 2),
                None,
            ]
        )
    )


def _random_holiday_change(rng, index):
    base_date = rng.choice(
        [date(2011, 6, 30), date(2012, 12, 31), date(2013, 9, 30), date(2014, 6, 13)]
    )
    return (
        index * 31 % 127,
        None if index % 15 == 0 else base_date + timedelta(days=rng.randint(-4, 1)),
        rng.choice([None, "", "ADD", " add", *["add", "withdraw"] * 4]),
        rng.choice(
            [datetime(2014, 6, 30, 23, 59), datetime(2014, 7, 1), datetime(2014, 10, 9)]
        ),
    )


def _random_order_date(rng):
    if rng.random() < 0.25:
        boundary_dates = [
            "2011-03-01",
            "2011-12-31",
            "2014-03-01",
            "2014-04-01",
            "2014-06-15",
            "2014-06-30",
        ]
        return datetime.fromisoformat(rng.choice(boundary_dates)) + timedelta(
            rng.choice([-1, 0, 0, 1])
        )
    next_quarter = datetime(rng.randint(2011, 2014), rng.choice([1, 4, 7, 10]), 1)
    return next_quarter - timedelta(
        days=rng.choice([1, 14, 15, 16, 18, 21, 22, 23, 45, 70, 90])
    )


def _random_order(rng, order_id):
    date_overrides = {
        0: datetime(1969, 12, 17),
        1: datetime(2015, 2, 1),
        HOT_ORDER: datetime(2014, 4, 2),
    }
    order_date = date_overrides.get(order_id) or _random_order_date(rng)
    delay_days = rng.choice(
        [None, -40, 0, 13, 14, 15, 16, 17, 20, 21, 22, 23, 30, 30, 65, 200]
    )
    time_of_day = timedelta(hours=rng.choice([0, 0, 23.99]))
    return (
        order_id,
        _skewed_choice(rng, HOT_CUSTOMER, range(-2, 45)),
        rng.choice([None, 1, 2, 3, 4, 5, 99]) if order_id != 1 else 77,
        rng.choice(_TOTALS),
        order_date + time_of_day,
        rng.choice([None, order_date + timedelta(days=15)]),
        (
            None
            if delay_days is None
            else order_date + timedelta(days=delay_days, hours=rng.choice([0, 23]))
        ),
        order_date + timedelta(days=rng.choice([0, 0, 0, 14, 15, 100]), hours=23),
    )


def _random_order_line(rng, line_id):
    order_id = _skewed_choice(rng, HOT_ORDER, range(-30, 700))
    if line_id % 10 == 0:
        order_id = _LARGE_ORDERS[line_id // 10 % 2]
    # Adjacent product families overlap by one product, forming a chain. Large orders sample all products.
    product_family = range(order_id % 40 * 3, order_id % 40 * 3 + 4)
    product_ids = (
        range(-1, 120) if order_id in (HOT_ORDER, *_LARGE_ORDERS) else product_family
    )
    amount = rng.choice([None, *_TOTALS])
    quantity = rng.choice([None, -2, 0, 1, 1, 2, 2**31 - 1])
    return (
        line_id,
        order_id,
        _skewed_choice(rng, HOT_PRODUCT, product_ids),
        quantity,
        amount,
        amount,
    )


def _correction(rng, index, orders):
    order_id = _skewed_choice(rng, HOT_ORDER, range(700, 920))
    order_date = orders[min(order_id - ORDER_IDS.start, len(orders) - 1)][4].date()
    payment_date = rng.choice(
        [
            None,
            *(order_date + timedelta(days=delay_days) for delay_days in (13, 20, 30)),
        ]
    )
    return index * 7919 % 401, order_id, payment_date, rng.choice(_TIMESTAMPS)


def _random_order_entry(rng, entry_id):
    order_date = _random_order_date(rng)
    return (
        entry_id,
        rng.choice([None, None, rng.randint(0, 40), rng.randint(950, 955)]),
        rng.choice([None, HOT_CUSTOMER, HOT_CUSTOMER, *rng.sample(range(-2, 50), 6)]),
        rng.choice([None, 1, 2]),
        rng.choice([None, *_TOTALS]),
        (
            rng.choice(EDGE_CASE_DATE_STRINGS)
            if rng.random() < 0.4
            else f"{order_date:%Y%m%d}"
        ),
        rng.choice([None, order_date.date() + timedelta(days=17)]),
        datetime(2014, 10, rng.randint(1, 31), 23, 59),
    )


def _skewed_choice(rng, hot_key, keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(keys)


def _add_duplicates(rng, rows):
    rows_with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    )
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
