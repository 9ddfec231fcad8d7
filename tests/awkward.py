"""Randomly generated input tables covering the edge cases that the schemas allow.

They include nulls in nullable columns, ties, duplicate deliveries, unmatched join keys, call cycles
and timestamps in daylight-saving gaps. Every table has a hot key holding a third of its rows.
"""

import datetime as dt
import random
from decimal import Decimal

from tests.support import arrow_schema, write_tables

_TEXT_FRAGMENTS = [
    "select a1, 2b from t_9 ",
    "WHERE unitprice BETWEEN 1.5 and 20 ",
    "where  UnitPrice between ",
    "sys.dm_exec_query_stats ",
    "SYS.DM-EXEC📦QUERY STATS",
    "in (1, 2,3 , 'x')",
    "'it''s'",
    "'",
    "\t\r\n",
    "   ",
    "option (USE\tHint ('Aa_1', 'b', 'no good', 'B'))",
    "reuse hint('c'",
    ")",
    "s.f(",
    " s.f (1) ",
    " S.É(x) ",
    "xs.f(",
    " s.f\t(",
    "Ñ倉📦7",
]
_RAW_DATES = [
    None,
    "",
    " ",
    "2023-02-28",
    "2023-02-29",
    "2024-02-29T23:59:59.999",
    " 2023-03-12 02:30:00 ",
    "2023-01-01 24:00:00",
    "2023-01-01 10:00:60",
    "2023-01-01 10:00:00.1234",
    "2023-01-01\n",
    "\t2023-01-01",
    "1752-12-31",
    "1753-01-01",
    "9999-12-31",
    "2023-1-1",
    "01/02/2023",
]
_RAW_AMOUNTS = [
    *(None, float("nan"), float("inf"), float("-inf"), -0.0, 1e-9, 1e300),
    *(1.005, -1.005, 2.675, 0.005, 9999999999.994, 9999999999.995, 1e10),
]
_EDGE_CASE_TIMESTAMPS = [
    "2023-03-12 02:30",
    "2023-11-05 01:30",
    "2023-12-01",
    "2023-12-18",
]


class _RowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def maybe(self, value):
        return None if self.random.random() < 0.12 else value

    def skewed(self, max_value):
        return 3 if self.random.random() < 1 / 3 else self.random.randint(1, max_value)

    def decimal(self, low, high, scale):
        unscaled = self.random.randint(low * 10**scale, high * 10**scale)
        return Decimal(unscaled).scaleb(-scale)

    def time(self, start, days):
        if self.random.random() < 0.1:
            return dt.datetime.fromisoformat(self.pick(*_EDGE_CASE_TIMESTAMPS))
        step = self.pick(1, 60_000_000, 3_600_000_000)
        micros = self.random.randrange(days * 86_400_000_000) // step * step
        return dt.datetime.fromisoformat(start) + dt.timedelta(microseconds=micros)

    def redelivered(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def statement(self):
        handle = self.skewed(25)
        offsets = [(0, -1), (4, 41), (7, 3), (-6, 10), (500, -1)]
        start, end = offsets[0] if handle == 3 else self.pick(*offsets)
        return {"sql_handle": handle, "start_offset": start, "end_offset": end}

    def sale(self):
        return {
            "sale_date": self.maybe(
                dt.date(2022, 12, 1) + dt.timedelta(3 * self.skewed(40))
            ),
            "total": self.maybe(
                self.pick(50, -50, "9999999999.99", self.decimal(-9, 99, 2))
            ),
            "freight": self.maybe(self.maybe(self.decimal(0, 5, 2))),
        }

    def header(self, order_id):
        order_date = self.time("2023-11-20", 45)
        return {
            "sales_order_id": order_id,
            "order_date": order_date,
            "ship_date": self.maybe(
                order_date + dt.timedelta(hours=self.random.randint(-60, 900))
            ),
            "purchase_order_number": self.pick(None, "", f"PO{order_id}"),
            "account_number": self.maybe(
                self.pick("A{}", "a{}", "A{} ").format(self.skewed(30))
            ),
            "currency_rate_id": self.maybe(self.skewed(70)),
            "sub_total": self.maybe(
                self.pick(2, -2, "987654321098.7654", self.decimal(-9, 99, 4))
            ),
        }

    def line(self):
        prices = (100, 110, "99.9999", "110.0001", 12600, self.decimal(0, 60000, 4))
        return {
            "sales_order_id": self.skewed(230),
            "product_id": self.skewed(20),
            "order_qty": self.maybe(self.pick(-2, 0, 1, 5, 6, 40, 41)),
            "unit_price": self.maybe(self.pick(*prices)),
            "unit_discount": self.maybe(self.pick(0, "0.3333", "-1.5")),
            "line_total": self.maybe(self.pick(0, 2, 500, self.decimal(-9, 99, 4))),
            "tracking_number": self.maybe("TK1"),
        }

    def rate(self):
        return {
            "rate_date": dt.date(2023, 1, self.random.randint(1, 12)),
            "currency_code": self.pick("ZKA", "zka", "ZKB", "BASE"),
            "average_rate": self.pick(None, 3, -7, "0.0123", self.decimal(1, 900, 4)),
        }

    def message(self, intake_id):
        return {
            "intake_id": intake_id,
            "received_at": self.pick("2023-11-29", self.time("2023-11-25", 12)),
            "sold_at": self.pick("2023-05-06", self.pick(*_RAW_DATES)),
            "total": self.pick(
                self.random.randrange(10**6) / 1000, self.pick(*_RAW_AMOUNTS)
            ),
            "freight": self.pick(self.random.random(), 2.5, self.pick(*_RAW_AMOUNTS)),
        }

    def entry(self, entry_id):
        return {
            "entry_id": entry_id,
            "batch_id": self.skewed(150),
            "received_at": self.time("2023-11-25", 12),
            "sale_id": self.maybe(
                self.pick(self.skewed(600), self.random.randint(700, 740))
            ),
            **self.sale(),
        }

    def execution(self, exec_id):
        random_elapsed_us = int(10 ** (self.random.random() * 10.5))
        parents = (None, None, exec_id - 1, exec_id - 1, self.skewed(1300))
        return {
            "exec_id": exec_id,
            "ts": self.time("2023-12-12", 16),
            "parent_exec_id": (
                self.pick(*parents) if exec_id % 100 else exec_id + self.pick(0, 1)
            ),
            "compat_level": self.pick(None, 130, 140, 150, 150),
            "est_rows": self.maybe(self.pick(-4, 0, 1, 10, 100, 999)),
            "actual_rows": self.maybe(self.pick(0, 1, 9, 10, 100, 10**18)),
            "ideal_kb": self.maybe(self.pick(0, 100, 101, 900)),
            "grant_kb": self.maybe(self.pick(*[100] * 40, 0, 101, 300, -5)),
            "used_kb": self.maybe(self.pick(0, 49, 50, 51)),
            "elapsed_us": self.pick(-1500, 0, 1999, 3_600_000_000, random_elapsed_us),
            "cpu_us": self.pick(0, 0, 7, self.random.randrange(5000)),
            "logical_reads": self.random.randint(-1, 99),
            **self.statement(),
        }

    def poll(self):
        counters = {
            name: self.random.randint(-500, 9000)
            for name in arrow_schema("statement_counters").names[6:]
        }
        return {
            **{
                name: self.maybe(n) if name.endswith("kb") else n
                for name, n in counters.items()
            },
            "execution_count": self.random.randint(0, 9),
            "polled_at": self.time("2023-11-25", 25),
            "creation_time": self.pick("2023-11-01", "2023-11-01", "2023-11-02"),
            **self.statement(),
        }

    def batch(self, handle):
        text = "".join(
            self.random.choices(_TEXT_FRAGMENTS, k=self.random.randint(0, 12))
        )
        return {
            "sql_handle": handle,
            "object_id": self.pick(None, self.random.randint(1, 8)),
            "batch_text": self.maybe(text),
        }


def generate_edge_case_tables(seed):
    generator = _RowGenerator(seed)
    sale_ids = [
        *generator.random.sample(range(-70, 380), 300),
        *range(384, 600),
        2**40,
        2**62,
    ]
    routines = [("s", "f"), ("S", "F"), ("s", "é"), ("t", "f"), ("xs", "f")]
    return {
        "order_header": [generator.header(order_id) for order_id in range(1, 201)],
        "order_detail": [{"detail_id": i, **generator.line()} for i in range(700)],
        "currency_rate": [
            {"currency_rate_id": i, **generator.rate()} for i in range(60)
        ],
        "sale_ledger": [
            {"sale_id": sale_id, **generator.sale()} for sale_id in sale_ids
        ],
        "sale_intake": generator.redelivered(
            [generator.message(i) for i in range(400)]
        ),
        "sale_batches": generator.redelivered([generator.entry(i) for i in range(400)]),
        "exec_log": generator.redelivered(
            [generator.execution(i) for i in range(1, 1201)]
        ),
        "statement_counters": [
            {"counter_id": i, **generator.poll()} for i in range(400)
        ],
        "statement_text": [generator.batch(handle) for handle in range(2, 80)],
        "catalog_objects": [
            {
                "object_id": i,
                "schema_name": schema,
                "object_name": name,
                "object_type": object_type,
            }
            for i, (schema, name) in enumerate(routines, start=1)
            for object_type in ["procedure" if schema == "xs" else "scalar_function"]
        ],
    }


def write_edge_case_tables(directory, seed, num_files=3):
    """Write each table, split round-robin across `num_files` files, and return the directory."""
    tables = generate_edge_case_tables(seed)
    for i in range(num_files):
        write_tables(
            directory, **{name: rows[i::num_files] for name, rows in tables.items()}
        )
    return str(directory)
