"""Small input tables with far more nulls, ties, duplicates and skew than real data.

All symbols, addresses, URLs and malformed payloads here are synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from candleworks.schemas import MEASURES
from candleworks.sources.inputs import INPUT_SCHEMAS
from tests.support import make_arrow_table

HOT_SYMBOL = "ZORVEKUSDT"
SYMBOLS = [
    HOT_SYMBOL,
    "zorvekusdt",
    " AUSDT",
    "",
    "  ",
    "ÉUSDT",
    "éUSDT",
    "BQELT",
    *(f"S{i}USDT" for i in range(60)),
]
LAST_DAY = dt.date(2025, 3, 11)
DAY_MS = 86_400_000


def write_dirty_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    raw_rows = _generate_raw_history(rng)
    tables = {
        "raw_ohlcv": raw_rows,
        "landing_ohlcv": _landed(rng, raw_rows),
        "ticker_responses": _generate_ticker_responses(rng),
        "candle_responses": _generate_candle_responses(rng),
        "hourly_updates": _generate_feed_updates(rng),
        "pair_listings": _generate_listings(rng),
        "valid_domains": [
            ("@a.example",),
            ("@a.example",),
            ("@B.EXAMPLE",),
            (" @c.example ",),
            (None,),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def epoch_ms(time: dt.date | dt.datetime) -> int:
    return (
        dt.datetime.fromisoformat(str(time)) - dt.datetime(1970, 1, 1)
    ) // dt.timedelta(milliseconds=1)


def make_payload_candle(day: dt.date, close: object = "1.5") -> list:
    """Build a daily candle in the exchange's payload format."""
    start_ms = epoch_ms(day)
    return [
        start_ms,
        "1.0",
        "2.0",
        "0.5",
        close,
        "10.0",
        start_ms + DAY_MS - 1,
        "15.0",
        7,
        "4.0",
        "6.0",
        "0",
    ]


def _maybe_corrupt(
    rng: random.Random, value: object, *replacements: object, chance: float = 0.06
) -> object:
    return rng.choice(replacements) if rng.random() < chance else value


def _generate_measures(rng: random.Random) -> dict:
    """Generate measures as multiples of 0.25, so that sums are exact and ties are frequent."""
    values = {name: rng.randint(1, 40) / 4 for name in MEASURES}
    values["quote_asset_volume"] = rng.randint(400, 4000) / 4
    values["number_of_trades"] = rng.choice([1999, 2000, *range(90, 110)])
    return {
        name: _maybe_corrupt(
            rng, value, None, value * 0, -value, value * 50, value * 100_000
        )
        for name, value in values.items()
    }


def _generate_candle_version(
    rng: random.Random, symbol: str | None, days_back: int, batch: int
) -> dict:
    loaded_at = dt.datetime(2025, 3, 1 + batch, 2, 30)
    day = LAST_DAY - dt.timedelta(days_back)
    return {
        "symbol": symbol,
        "event_date": day,
        **_generate_measures(rng),
        "batch_id": batch,
        "loaded_at": loaded_at,
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _generate_raw_history(rng: random.Random) -> list[dict]:
    rows = [
        _generate_candle_version(rng, symbol, days_back, rng.randint(1, 9))
        for symbol in SYMBOLS
        for days_back in range(8)
        for _ in range(20 if symbol == HOT_SYMBOL else rng.randint(0, 3))
    ]
    old_rows = [
        _generate_candle_version(rng, HOT_SYMBOL, days_back, 1)
        for days_back in (39, 405, 1866)
    ]
    return _with_duplicates(rng, rows + old_rows)


def _landed(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    loaded_rows = [
        row for row in raw_rows if row["batch_id"] not in (3, 9) and rng.random() < 0.95
    ]
    dense_days = [
        _generate_candle_version(rng, symbol, days_back, 2)
        for symbol in SYMBOLS
        for days_back in (12, 13, 14)
    ]
    long_history = [
        _generate_candle_version(rng, s, n, 1)
        for s in SYMBOLS[:3]
        for n in range(8, 420)
        if rng.random() < 0.9
    ]
    flat_prices = [
        {
            **_generate_candle_version(rng, "FLATUSDT", n, 4),
            "close": 2.0,
            "taker_buy_base": None,
        }
        for n in (40, 41, 70)
    ]
    null_key_rows = [
        {
            **_generate_candle_version(
                rng, rng.choice([None, "S1USDT"]), 0, rng.choice([1, 8])
            ),
            "event_date": day,
        }
        for day in (None, LAST_DAY) * 6
    ]
    return _with_duplicates(
        rng, loaded_rows + dense_days + long_history + flat_prices + null_key_rows
    )


def _generate_response(
    rng: random.Random, response_id: int, batch: int, body: list
) -> dict:
    payload = json.dumps(body, indent=rng.choice([None, 1]))
    bad_payloads = (
        None,
        "",
        "[]",
        payload[:-1],
        payload + "]",
        '{"code": -1}',
        "<html>",
    )
    return {
        "response_id": response_id,
        "batch_id": batch,
        "fetched_at": dt.datetime(2025, 3, 14 + batch % 2, 1),
        "http_status": _maybe_corrupt(rng, 200, None, 503),
        "payload": _maybe_corrupt(rng, payload, *bad_payloads, chance=0.2),
    }


def _generate_ticker_responses(rng: random.Random) -> list[dict]:
    rows = []
    for response_id in range(24):
        volumes = ("0", "9", "10.0", 10, "1e2", "-3", 25.5)
        entries = [
            {"symbol": s, "quoteVolume": rng.choice(volumes), "extra": [{}]}
            for s in SYMBOLS + SYMBOLS[:3]
        ]
        malformed = (
            {"symbol": 5, "quoteVolume": 1},
            {"symbol": "X"},
            {"symbol": "X", "quoteVolume": "n/a"},
            None,
            3,
        )
        entries.append(_maybe_corrupt(rng, entries[0], *malformed, chance=0.3))
        rows.append(_generate_response(rng, response_id, 9 + response_id % 4, entries))
    return _with_duplicates(rng, rows)


def _generate_candle_responses(rng: random.Random) -> list[dict]:
    rows = []
    for response_id in range(400):
        closes = ("1.25", 3, 2.5, None, "-1e-7", "12345678.12345678")
        candles = [
            make_payload_candle(LAST_DAY + dt.timedelta(n), rng.choice(closes))
            for n in range(rng.randint(1, 3))
        ]
        last = candles[-1]
        malformed = (
            last[:11],
            [*last, 0],
            [None, *last[1:]],
            [*last[:11], []],
            [*last[:4], "n/a", *last[5:]],
            None,
        )
        edge_cases = (
            [*last[:11], last_field] for last_field in (' a,"b"\n', "", None, True)
        )
        candles[-1] = _maybe_corrupt(rng, last, *malformed, *edge_cases, chance=0.3)
        request = {
            "symbol": _maybe_corrupt(
                rng, rng.choice(SYMBOLS), None, HOT_SYMBOL, chance=0.2
            ),
            "request_url": f"https://api.example/v2/candles?limit={rng.choice(['', 3])}&x=1",
        }
        rows.append(
            {
                **_generate_response(rng, response_id, rng.randint(9, 13), candles),
                **request,
            }
        )
    return _with_duplicates(rng, rows)


def _generate_feed_updates(rng: random.Random) -> list[dict]:
    rows, update_id = [], 0
    for symbol in (*SYMBOLS[:4], *SYMBOLS[8:10], None, "FEEDONLY"):
        for hour in range(72):
            open_time = dt.datetime(2025, 3, 8) + dt.timedelta(hours=hour)
            for _ in range(6 if symbol == HOT_SYMBOL else rng.randint(0, 2)):
                update_id += _maybe_corrupt(rng, 1, 2, 1000)
                event_time = open_time + dt.timedelta(
                    minutes=rng.choice([0, 30, 60]), milliseconds=rng.randint(0, 1)
                )
                delay = dt.timedelta(
                    seconds=rng.choice([-1, 0, 600, 600.000001, 90_000])
                )
                rows.append(
                    {
                        "update_id": update_id,
                        "symbol": symbol,
                        "open_time": _maybe_corrupt(rng, open_time, None, chance=0.02),
                        "close_time": open_time + dt.timedelta(milliseconds=3_599_999),
                        **_generate_measures(rng),
                        "is_final": rng.choice([True, True, False, None]),
                        "event_ms": _maybe_corrupt(rng, epoch_ms(event_time), None),
                        "received_at": event_time + delay,
                    }
                )
    return _with_duplicates(rng, rows)


def _generate_listings(rng: random.Random) -> list[dict]:
    days = [
        None,
        dt.date(2099, 12, 31),
        *(LAST_DAY - dt.timedelta(n) for n in (0, 3, 5, 40, 100, 390)),
    ]
    choices = {
        "symbol": [None, "USDT", "AUSDT", "ABC\n", *SYMBOLS[:20], *[HOT_SYMBOL] * 12],
        "base_asset": [None, "", "USDT", "A", "ZORVEK"],
        "quote_asset": [None, "", "USDT", "USDT", "ZORVEK"],
        "status": [
            None,
            "",
            "trading",
            "TEST",
            "UNKNOWN",
            "HALTED",
            *["TRADING", "PAUSED"] * 4,
        ],
        "valid_from": days,
        "valid_to": days,
        "display_name": [
            None,
            "",
            "  ",
            "\t",
            " ",
            "😀😀",
            "Réseau",
            "SHOUTS",
            "Plain name",
            "x" * 41,
        ],
        "contact_email": [
            None,
            "",
            " ",
            "@",
            "a@a.example",
            "a@a.example\n",
            "noreply@x@B.EXAMPLE",
            "b at c",
        ],
        "website": [
            None,
            "",
            "plain.example",
            "plain.example?limit=&source=a/b",
            "android-app://com.example/x",
            "http://a.example:8080/",
            "https://a.example/p/q#f?utm_source=feedsource=x&limit=5",
        ],
        "notes": [
            None,
            "",
            "REF-12",
            "😀 REF-123456 x\nref-777 Ref-8888 REF-999",
            "ref-1234",
            "see REF 1",
        ],
        "seat": [
            None,
            {"lat": None, "lon": 1.0},
            {"lat": 10.0, "lon": 179.5},
            {"lat": -33.5, "lon": 20.0},
        ],
        "office": [
            None,
            *(
                {"lat": 10.0, "lon": lon, "area_ft2": 120.5}
                for lon in (179.5, -179.5, None)
            ),
        ],
    }
    choices["office"] += [
        {"lat": 0.0, "lon": 0.0, "area_ft2": area}
        for area in (None, 0.0, -4.0, 50_000.0)
    ]
    return [
        {
            "listing_id": n,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for n in range(300)
    ]
