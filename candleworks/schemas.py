"""Column names and table schemas. All timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def symbol_bucket(num_buckets: int) -> dict[str, str]:
    """Return a partition spec that hashes symbols into ``num_buckets`` buckets."""
    return {"symbol_bucket": f"pmod(xxhash64(symbol), {num_buckets})"}


MEASURE_TYPES = {
    "open": DOUBLE,
    "high": DOUBLE,
    "low": DOUBLE,
    "close": DOUBLE,
    "volume": DOUBLE,
    "quote_asset_volume": DOUBLE,
    "number_of_trades": LONG,
    "taker_buy_base": DOUBLE,
    "taker_buy_quote": DOUBLE,
}
CANDLE_TYPES = {"symbol": STRING, "event_date": DATE, **MEASURE_TYPES}
HISTORY_TYPES = {**CANDLE_TYPES, "batch_id": LONG, "loaded_at": TIMESTAMP}

MEASURES = tuple(MEASURE_TYPES)
CANDLE_KEY = ("symbol", "event_date")
VERSION_KEY = (*CANDLE_KEY, "batch_id")
CANDLE_COLUMNS = tuple(CANDLE_TYPES)
EVENT_MONTH = "trunc(event_date, 'month')"
EVENT_YEAR = "trunc(event_date, 'year')"
SYMBOL_BUCKETS = 16

# The 12 fields of a candle, in the order they appear in the exchange payload.
PAYLOAD_CANDLE_TYPES = {
    "open_time": TIMESTAMP,
    "open": DOUBLE,
    "high": DOUBLE,
    "low": DOUBLE,
    "close": DOUBLE,
    "volume": DOUBLE,
    "close_time": TIMESTAMP,
    "quote_asset_volume": DOUBLE,
    "number_of_trades": LONG,
    "taker_buy_base": DOUBLE,
    "taker_buy_quote": DOUBLE,
    "ignore": STRING,
}

HISTORY_SCHEMA = struct(**HISTORY_TYPES)
STAGING_SCHEMA = struct(**CANDLE_TYPES, batch_id=LONG)

TICKER_RESPONSES_SCHEMA = struct(
    response_id=LONG,
    batch_id=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    payload=STRING,
)
CANDLE_RESPONSES_SCHEMA = struct(
    response_id=LONG,
    batch_id=LONG,
    symbol=STRING,
    request_url=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    payload=STRING,
)
REJECTED_RESPONSES_SCHEMA = struct(
    feed=STRING,
    response_id=LONG,
    batch_id=LONG,
    http_status=INT,
    verdict=STRING,
    payload=STRING,
)

HOURLY_UPDATES_SCHEMA = struct(
    update_id=LONG,
    symbol=STRING,
    **{
        name: data_type
        for name, data_type in PAYLOAD_CANDLE_TYPES.items()
        if name != "ignore"
    },
    is_final=BOOLEAN,
    event_ms=LONG,
    received_at=TIMESTAMP,
)

PAIR_LISTINGS_SCHEMA = struct(
    listing_id=LONG,
    symbol=STRING,
    base_asset=STRING,
    quote_asset=STRING,
    status=STRING,
    valid_from=DATE,
    valid_to=DATE,
    display_name=STRING,
    contact_email=STRING,
    website=STRING,
    notes=STRING,
    seat=struct(lat=DOUBLE, lon=DOUBLE),
    office=struct(lat=DOUBLE, lon=DOUBLE, area_ft2=DOUBLE),
)
VALID_DOMAINS_SCHEMA = struct(valid_domain=STRING)
