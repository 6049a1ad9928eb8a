"""Generate small edge-case tables. All names, trades and malformed lines are synthetic.

The data covers key skew (one key holds a third of each table), timestamps that tie or are out of
order relative to `seq`, gaps exactly at and one microsecond either side of every threshold,
arrival times from year 1 to year 9999, and sums that overflow.
"""

import itertools
import math
import random
from datetime import date, datetime, timedelta, timezone
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq

from tallyweir.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
# Shortly before daylight saving time starts in the test session's time zone.
_START_TIME = datetime(2025, 3, 9, 5, 10, tzinfo=timezone.utc)
_BEFORE_1970 = datetime(1969, 12, 31, 23, 50, tzinfo=timezone.utc)
_EXTREME_ARRIVALS = [
    datetime(1, 1, 2, tzinfo=timezone.utc),
    _BEFORE_1970,
    datetime(1970, 1, 1, tzinfo=timezone.utc),
    datetime(9999, 12, 31, tzinfo=timezone.utc),
]
# These two characters sort differently by code point and by UTF-16 code unit.
_SYMBOLS = ["\N{GRINNING FACE}", "\N{HALFWIDTH WHITE CIRCLE}"]
_TEXTS = [
    "",
    " ",
    "June ",
    "june",
    "Ünï",
    '"a',
    'b"c\\',
    "#x",
    "a/b=%",
    "007",
    "null",
    *_SYMBOLS,
]
_WORDS = ["the"] * 6 + [
    "The",
    "it's",
    "Grüße",
    "a_b",
    "42",
    "İs",
    "\N{KELVIN SIGN}ey",
    "\t",
]
_STOCKS = ["HOT"] * 5 + ["A", "a", "A ", "", "Ü", "DEFAULT", None, *_SYMBOLS]
_INVALID_NUMBERS = [
    "",
    " 1",
    "1 ",
    "1.0",
    "1e2",
    "--1",
    "+",
    "٣",
    "0x1F",
    "1_0",
    "9" * 25,
]
_INT32 = [
    "+7",
    "-0",
    "-3",
    "007",
    "0" * 40 + "5",
    "2147483647",
    "-2147483648",
    "2147483648",
]
_INT64 = ["9223372036854775807", "-9223372036854775808", "9223372036854775808", "+01"]


def _write_table(folder, name, rows):
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), table_path(str(folder), name))


class _RowGenerator(random.Random):
    def mostly(self, default, edge_cases, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def number(self, upper_bound, edge_cases=_INT32):
        return self.mostly(
            str(self.randrange(upper_bound)),
            [*edge_cases, *edge_cases, *_INVALID_NUMBERS],
        )

    def line(self, *fields):
        text = ",".join(fields)
        malformed = [
            None,
            "",
            text + ",",
            text + ",x",
            ",".join(fields[:-1]),
            text.replace(",", ";"),
        ]
        return self.mostly(text, malformed)

    def times(
        self, count, default_gap, thresholds=(), probability=0.0, start=_START_TIME
    ):
        """Return non-decreasing timestamps with some gaps at `thresholds` seconds or a microsecond off."""
        boundary_gaps = [
            threshold + offset
            for threshold in thresholds
            for offset in (-1e-6, 0, 0, 1e-6)
        ]
        gaps = [
            self.mostly(
                self.choice([0, default_gap, default_gap]), boundary_gaps, probability
            )
            for _ in range(count)
        ]
        return list(
            itertools.accumulate(
                (timedelta(seconds=gap) for gap in gaps), initial=start
            )
        )

    def numbered(self, rows):
        """Add a `seq` that only roughly follows the input order, and shuffle the rows."""
        indices, seq = range(len(rows)), -500
        for index in sorted(
            indices, key=lambda index: index + self.mostly(0, [-9, 40, 300], 0.03)
        ):
            seq += self.mostly(1, [2, 10**15])
            rows[index]["seq"] = seq
        return self.sample(rows, len(rows))

    def feed(self, make_row, *timing_args):
        rows = [{"arrived_at": ts, **make_row(ts)} for ts in self.times(*timing_args)]
        for row, ts in zip(self.sample(rows, 16), itertools.cycle(_EXTREME_ARRIVALS)):
            row["arrived_at"] = ts
        return self.numbered(rows)

    def price(self, ts):
        base_price = [100.0, 105.0, 94.0, 94.0, 120.0][int(ts.timestamp()) // 300 % 5]
        return self.mostly(
            base_price - self.choice([0, 0, 0.25, 0.5]), [0.0, -3.5, 9.0, 30.0], 0.03
        )

    def trade(self, ts):
        stock = self.choice(_STOCKS)
        price = 50.0 if stock == "a" else self.price(ts)
        return {
            "stock": stock,
            "ts": self.mostly(ts, [None], 0.02),
            "price": self.mostly(price, [None, math.nan, math.inf, -math.inf], 0.02),
            "volume": self.mostly(self.randrange(4) * 1250, [None, -1, 2**31 - 1, 1]),
        }

    def trade_line(self, arrived_at):
        ts = arrived_at - timedelta(
            seconds=self.mostly(0, [59, 120, 121, 400, 4000, -70])
        )
        fields = [
            self.mostly(
                f"{ts:%d/%m/%Y}", ["29/02/2025", "1/3/2025", "01/01/0000", "05/10/1582"]
            ),
            self.mostly(
                f"{ts:%H:%M:%S}", ["24:00:00", "08:60:00", "8:00:00", "08:00:60"], 0.03
            ),
            self.mostly(
                str(self.price(ts)), ["+100", "1.", ".5", "NaN", "1e2", "-0.0"], 0.05
            ),
            self.number(3),
        ]
        line = self.mostly(self.line(*fields), ["resent", "Resent"], 0.15)
        return {"stock": self.mostly(self.choice(_STOCKS), ["NEW"], 0.05), "line": line}

    def purchase(self):
        day = date(2023, 11, 1) + timedelta(days=self.randrange(0, 500, 20))
        return {
            "purchase_date": self.mostly(day, [date.min, date(1582, 10, 10), date.max]),
            "month_name": self.mostly(self.choice(["June", f"{day:%B}"]), _TEXTS, 0.2),
            "category": self.mostly(self.choice(["Category5", "Category1"]), _TEXTS),
            "product": self.choice(_TEXTS),
            "amount": self.mostly(self.randrange(-2, 3), [2**31 - 1, -(2**31)]),
        }

    def purchase_with_holes(self):
        return {
            name: self.mostly(value, [None]) for name, value in self.purchase().items()
        }

    def purchase_line(self, _):
        day, *text_fields, _ = self.purchase().values()
        date_str = f"{day.day:02d}-{day.month:02d}-{day.year:04d}"
        edge_cases = [
            "31-06-2024",
            "00-01-2024",
            "01-01-0000",
            "1-1-2024",
            "29-02-2024",
        ]
        return {
            "line": self.line(
                self.mostly(date_str, edge_cases), *text_fields, self.number(4)
            )
        }

    def employee_line(self, _, hot_share):
        fields = [
            self.mostly(
                self.mostly(f"E{self.randrange(60)}", _TEXTS), ["HOT"], hot_share
            ),
            self.choice(_TEXTS),
            self.mostly("Clerk", ["", "Chief"], 0.3),
            self.mostly("Stores", _TEXTS),
            self.mostly("D1", _TEXTS, 0.5),
        ]
        return {"line": self.line(*fields)}

    def person_line(self, _):
        person_id = self.mostly(self.number(12, _INT64), ["7", "007"], 0.33)
        return {"line": self.line(person_id, self.choice(_TEXTS))}

    def redelivered(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def keyed_line(self, _):
        key = self.mostly(self.number(8, _INT64), ["1"], 0.33)
        return {"line": self.line(key, self.number(100, _INT64))}

    def timed_line(self, arrived_at):
        millis = int(arrived_at.timestamp() * 1000) - self.mostly(
            0, [1, 1999, 2000, 9000, -3000], 0.3
        )
        edge_cases = [str(millis // 1000), f"{millis}000", f"+{millis}", "0"]
        return {
            "line": self.line(self.mostly(str(millis), edge_cases), self.number(100))
        }

    def text_line(self, _):
        text = " ".join(
            [*self.choices(_WORDS + _SYMBOLS, k=3), f"w{self.randrange(30)}"]
        )
        channel = self.mostly(
            "main", ["", "Main", "a/b=%", "007", "ü" * 200, "_x"], 0.4
        )
        edge_cases = [None, "", " ", "\N{BYTE ORDER MARK}marked"]
        return {"channel": channel, "line": self.mostly(text, edge_cases, 0.3)}


def write_awkward_tables(folder, seed=7):
    """Write edge-case data for every table to `folder`."""
    gen = _RowGenerator(seed)
    trade_times = gen.times(100, 10, [30], 0.1, _BEFORE_1970)
    trade_times += gen.times(2500, 2, [30, 30, 300], 0.003)
    feed_start = trade_times[-1] - timedelta(minutes=8)
    tables = {
        "trades": gen.numbered([gen.trade(ts) for ts in trade_times]),
        "purchases": gen.numbered([gen.purchase_with_holes() for _ in range(400)]),
        "trade_lines": gen.feed(gen.trade_line, 700, 3, [300], 0.008, feed_start),
        "purchase_lines": gen.feed(gen.purchase_line, 400, 0.25, [1, 2], 0.2),
        "employee_lines": gen.feed(partial(gen.employee_line, hot_share=0.33), 300, 1),
        "resignation_lines": gen.feed(
            partial(gen.employee_line, hot_share=0.02), 50, 4
        ),
        "person_lines": gen.redelivered(
            gen.feed(gen.person_line, 100, 50, [100], 0.03)
        ),
        "location_lines": gen.redelivered(
            gen.feed(gen.person_line, 200, 25, [100], 0.03)
        ),
        "keyed_number_lines": gen.feed(gen.keyed_line, 600, 0.05, [2], 0.02),
        "timed_number_lines": gen.feed(gen.timed_line, 300, 0.25, [2], 0.05),
        "text_lines": gen.feed(gen.text_line, 300, 30, [300], 0.02),
        "number_lines": [
            {"file_name": "numbers.txt", "line": gen.line(gen.number(9))}
            for _ in range(300)
        ],
    }
    for name, rows in tables.items():
        _write_table(folder, name, rows)


def write_empty_tables(folder):
    """Write an empty table for every schema to `folder`."""
    for name in SCHEMAS:
        _write_table(folder, name, [])
