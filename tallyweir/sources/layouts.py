"""Record layouts for the supported feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions.fields import (
    dashed_date,
    epoch_millis,
    int32,
    int64,
    non_empty,
    plain_decimal,
    utc_date_and_time,
)
from tallyweir.sources.delimited import Field, Layout, records
from tallyweir.sources.tables import read_table

# The stock symbol assigned to the single unnamed trade feed.
DEFAULT_STOCK = "DEFAULT"

TEXT_LAYOUT = Layout(tags={"channel": ""})
UNPARSED_TRADE_LAYOUT = Layout(tags={"stock": DEFAULT_STOCK})
TRADE_LAYOUT = Layout(
    [
        Field("ts", utc_date_and_time, width=2),
        Field("price", plain_decimal),
        Field("volume", int32),
    ],
    reasons={"ts": "bad_time"},
    tags=UNPARSED_TRADE_LAYOUT.tags,
)
PURCHASE_LAYOUT = Layout(
    [
        Field("purchase_date", dashed_date),
        Field("month_name"),
        Field("category"),
        Field("product"),
        Field("amount", int32),
    ],
    reasons={"amount": "bad_amount", "purchase_date": "bad_date"},
)
EMPLOYEE_LAYOUT = Layout(
    [
        Field("employee_id"),
        Field("employee_name"),
        Field("designation"),
        Field("department"),
        Field("department_id", non_empty),
    ],
    reasons={"department_id": "short"},
)
PERSON_LAYOUT = Layout([Field("person_id", int64), Field("person_name", non_empty)])
LOCATION_LAYOUT = Layout([Field("person_id", int64), Field("place", non_empty)])
KEYED_NUMBER_LAYOUT = Layout([Field("key_id", int64), Field("value", int64)])
TIMED_NUMBER_LAYOUT = Layout([Field("ts", epoch_millis), Field("value", int32)])
NUMBER_LAYOUT = Layout([Field("number", int32)], allow_extra=False)

LAYOUTS = {
    "trade_lines": TRADE_LAYOUT,
    "purchase_lines": PURCHASE_LAYOUT,
    "employee_lines": EMPLOYEE_LAYOUT,
    "resignation_lines": EMPLOYEE_LAYOUT,
    "person_lines": PERSON_LAYOUT,
    "location_lines": LOCATION_LAYOUT,
    "keyed_number_lines": KEYED_NUMBER_LAYOUT,
    "timed_number_lines": TIMED_NUMBER_LAYOUT,
    "number_lines": NUMBER_LAYOUT,
    "text_lines": TEXT_LAYOUT,
}


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the valid lines of a stored line table as typed records."""
    return records(read_table(spark, data_dir, name), LAYOUTS[name])
