"""Validation and parsing of landed exchange responses.

Every response gets a ``verdict``, the first of these that applies:

``http_error``   the status is missing or is not 200
``bad_payload``  some part of the payload departs from the feed's form
``no_symbol``    a candle response does not say which pair it describes
``empty``        the payload is an array without elements
``ok``           anything else

A response is accepted or rejected as a whole, and no payload can make a job fail.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.functions.times import from_epoch

ACCEPTED_VERDICTS = ("ok", "empty")

# JSON tokens. The exchange may quote numbers, and its whole numbers have at most 13 digits.
_WHITESPACE = r"[ \t\r\n]*+"
_DECIMAL_TAIL = r"(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_DECIMAL = rf"[+-]?+\d++{_DECIMAL_TAIL}"
_JSON_NUMBER = rf"-?+(?:0|[1-9]\d*+){_DECIMAL_TAIL}"
_WHOLE_NUMBER = r'0|[1-9]\d{0,12}+|"\d{1,13}+"'
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_ELEMENT_PATTERNS = {
    schemas.TIMESTAMP: _WHOLE_NUMBER,
    schemas.LONG: _WHOLE_NUMBER,
    schemas.DOUBLE: rf'"{_DECIMAL}"|{_JSON_NUMBER}|null',
    schemas.STRING: rf"{_JSON_STRING}|{_JSON_NUMBER}|true|false|null",
}
_ELEMENTS = ",".join(
    f"{_WHITESPACE}(?>{_ELEMENT_PATTERNS[kind]}){_WHITESPACE}"
    for kind in schemas.PAYLOAD_CANDLE_TYPES.values()
)
_CANDLE = rf"{_WHITESPACE}\[{_ELEMENTS}\]{_WHITESPACE}"
# Possessive repeats never backtrack, so a payload of any length is checked in one pass.
_CANDLE_PAYLOAD = (
    rf"\A{_WHITESPACE}\[(?:{_CANDLE}(?:,{_CANDLE})*+|{_WHITESPACE})\]{_WHITESPACE}\z"
)

# A candle's last element as it is written. None of the eleven before it can hold a comma.
_LAST_ELEMENT = rf"\[(?:[^,]*+,){{11}}{_WHITESPACE}({_ELEMENT_PATTERNS[schemas.STRING]}){_WHITESPACE}\]"

# A word that no landed payload can contain, as it did not exist when they landed.
_ENVELOPE_KEY = f"seal_{uuid.uuid4().hex}"
# The symbol is read as a variant because a string field would also accept numbers and objects.
_TICKER_ENVELOPE_SCHEMA = f"{_ENVELOPE_KEY} array<array<struct<symbol: variant, quoteVolume: string>>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def is_accepted() -> Column:
    """True for a classified response that can be ingested."""
    return F.col("verdict").isin(*ACCEPTED_VERDICTS)


def classify_tickers(responses: DataFrame) -> DataFrame:
    """Add ``feed``, ``verdict``, ``elements`` and ``entries``, an array of ``(symbol, quote_volume)``."""
    # The parser stops at the end of the first value, so the payload is listed before a sealed array.
    # That one comes second only if the whole payload is exactly one value.
    envelope = F.concat(
        F.lit(f'{{"{_ENVELOPE_KEY}":['),
        F.col("payload"),
        F.lit(f',[{{"quoteVolume":"{_ENVELOPE_KEY}"}}]]}}'),
    )
    parsed = F.col("_parsed")
    listed, sealed = (F.get(parsed[_ENVELOPE_KEY], position) for position in (0, 1))
    well_formed = (
        (F.get(sealed, 0).quoteVolume == _ENVELOPE_KEY)
        & parsed.damage.isNull()
        & F.forall(
            listed,
            lambda entry: (F.schema_of_variant(entry.symbol) == "STRING")
            & entry.quoteVolume.rlike(rf"\A{_DECIMAL}\z"),
        )
    )
    entries = F.transform(
        listed,
        lambda entry: F.struct(
            entry.symbol.cast("string").alias("symbol"),
            entry.quoteVolume.try_cast("double").alias("quote_volume"),
        ),
    )
    parse = F.when(
        _is_http_ok(),
        F.from_json(envelope, _TICKER_ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    return (
        responses.withColumn("_parsed", _evaluate_once(parse))
        .withColumn("entries", _evaluate_once(F.when(well_formed, entries)))
        .withColumn("elements", F.array_size("entries"))
        .withColumns(
            {
                "feed": F.lit("ticker"),
                "verdict": _classify_response(lacks_symbol=F.lit(False)),
            }
        )
        .drop("_parsed")
    )


def classify_candles(responses: DataFrame) -> DataFrame:
    """Add ``feed``, ``verdict`` and ``elements``, the number of candles in a well-formed payload."""
    well_formed = _is_http_ok() & F.col("payload").rlike(_CANDLE_PAYLOAD)
    counted = responses.withColumn(
        "elements", _evaluate_once(F.when(well_formed, F.json_array_length("payload")))
    )
    return counted.withColumns(
        {
            "feed": F.lit("candle"),
            "verdict": _classify_response(F.col("symbol").isNull()),
        }
    )


def parse_candles(responses: DataFrame, *keep: str) -> DataFrame:
    """One row per candle of accepted responses: the ``keep`` columns and its 12 typed elements."""
    columns = []
    for position, (name, kind) in enumerate(schemas.PAYLOAD_CANDLE_TYPES.items()):
        text = F.get("_candle", position)
        if kind == schemas.TIMESTAMP:
            columns.append(from_epoch(text.cast("long"), "millisecond").alias(name))
        else:
            columns.append(text.try_cast(kind).alias(name))
    candle = F.explode(_extract_element_strings(F.col("payload"))).alias("_candle")
    return responses.select(*keep, candle).select(*keep, *columns)


def parse_ticker_history(responses: DataFrame) -> DataFrame:
    """One row per entry of every accepted ticker response, numbered in payload order."""
    good = (
        classify_tickers(responses).where(is_accepted()).dropDuplicates(["response_id"])
    )
    entries = good.select("*", F.posexplode("entries").alias("_position", "_entry"))
    entry_number = (F.col("_position") + 1).alias("entry_number")
    return entries.select(
        "response_id", entry_number, "batch_id", "fetched_at", "_entry.*"
    )


def parse_candle_history(responses: DataFrame) -> DataFrame:
    """One row per candle of every accepted candle response."""
    good = (
        classify_candles(responses).where(is_accepted()).dropDuplicates(["response_id"])
    )
    return parse_candles(good, "response_id", "batch_id", "symbol")


def _extract_element_strings(payload: Column) -> Column:
    """The twelve texts of each candle. The parser respells bare numbers, so a last one is taken as written."""
    parsed = F.from_json(payload, "array<array<string>>")

    def as_written(candle: Column, last: Column) -> Column:
        return F.when(
            last.rlike(r"\A[-0-9]"), F.array_append(F.slice(candle, 1, 11), last)
        ).otherwise(candle)

    mended = F.zip_with(
        parsed, F.regexp_extract_all(payload, F.lit(_LAST_ELEMENT)), as_written
    )
    return F.when(payload.rlike(r"\](?<=[0-9 \t\r\n]\])"), mended).otherwise(parsed)


def _is_http_ok() -> Column:
    return F.col("http_status").eqNullSafe(200)


def _classify_response(lacks_symbol: Column) -> Column:
    return (
        F.when(~_is_http_ok(), "http_error")
        .when(F.col("elements").isNull(), "bad_payload")
        .when(lacks_symbol, "no_symbol")
        .when(F.col("elements") == 0, "empty")
        .otherwise("ok")
    )


def _evaluate_once(costly: Column) -> Column:
    """Evaluate once per row. A plain column would be copied into each filter that refers to it."""
    return F.explode(F.array(costly))
