"""Small synthetic market dataset covering every kind of data quality issue the table schemas allow.

Timestamps and prices are sampled from short lists, so ties and exact boundary values are common.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from quotemill.schema import DECIMAL_COLUMNS, TICKER_FIELDS
from tests.support import HOUR_MS, MIDNIGHT_MS, parse_utc

START = parse_utc("2024-03-01T00:00:00")
N_HOURS = 60

PAIRS = [
    (base + quote, base, quote)
    for base, quote in [
        ("ORVAX", "QUVAL"),
        ("QUVAL", "ORVAX"),
        ("TELMU", "QUVAL"),
        ("TELMU", "ORVAX"),
        ("ØRE", "QUVAL"),
        ("ØRE", "ORVAX"),
        ("ØRE", "TELMU"),
        ("FLAT", "ØRE"),
        ("FLAT", "TELMU"),
        ("SELF", "SELF"),
        ("ISLE", "FAR"),
        ("IDLE", "QUVAL"),
    ]
]
EDGE_CASE_SYMBOLS = [
    None,
    "",
    " ",
    "orvaxquval",
    "ØREQUVAL ",
    "symbol",
    'a,"b"',
    "two\nlines",
    "back\\",
    "𝒳",
    "￮",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "1,5",
    "NaN",
    "Infinity",
    "-Infinity",
    "0",
    "-0.0",
    "-3",
    " 7.5 ",
    "1e2",
    "+.5",
]


def _generate_tickers(rng: random.Random) -> list[dict]:
    rows = []
    last_id_by_symbol = dict.fromkeys(
        [*(symbol for symbol, _, _ in PAIRS[:-1]), *EDGE_CASE_SYMBOLS], 100
    )
    for hour in (hour for hour in range(N_HOURS) if hour not in (9, 20, 21, 22)):
        captured_at = START + timedelta(hours=hour)
        for symbol in last_id_by_symbol:
            missing_rate = 0.6 if symbol in EDGE_CASE_SYMBOLS else 0.02
            if rng.random() < missing_rate or (symbol == "ISLEFAR" and 3 < hour < 40):
                continue
            last_id_by_symbol[symbol] += rng.choice([0, 0, 0, 0, 7, 30, -1])
            for _ in range(12 if symbol == "ORVAXQUVAL" else rng.choice([1, 2, 2, 3])):
                close_time = (
                    MIDNIGHT_MS
                    + hour * HOUR_MS
                    + rng.choice([0, 0, 1, HOUR_MS // 4, HOUR_MS // 2, HOUR_MS - 1])
                )
                row = _generate_record(
                    rng, symbol, close_time, last_id_by_symbol[symbol]
                )
                is_late = rng.random() < 0.1
                ingested_at = (
                    captured_at + timedelta(hours=12 - hour % 12)
                    if is_late
                    else captured_at
                )
                row |= {
                    "batch_id": f"{ingested_at:%Y%m%d_%H%M%S}"
                    + ("_test" if is_late else ""),
                    "timestamp_ingestion": rng.choice(
                        [ingested_at + timedelta(microseconds=999)] * 60
                        + [ingested_at, None]
                    ),
                    "batch_date": f"{ingested_at:%Y-%m-%d}",
                    "source": "saved" if is_late else None,
                }
                if hour == 30:
                    row |= {"last_price": "0.0", "quote_volume": "n/a"}
                rows += [row] * rng.choice([1, 1, 1, 2])
    rows.append({"batch_id": "20240301_093000"})
    rng.shuffle(rows)
    return rows


def _generate_record(
    rng: random.Random, symbol: str | None, close_time: int, last_id: int
) -> dict:
    price = (
        100
        if symbol == "FLATØRE"
        else rng.choice([95, 99, 100, 100, 101, 105, 110.25, 200, 1000])
    )
    trade_count = rng.choice([0, 1, 5, 40])
    record = dict.fromkeys(DECIMAL_COLUMNS, str(price)) | {
        "symbol": symbol,
        "close_time": close_time,
        "open_time": close_time + rng.choice([-24 * HOUR_MS] * 30 + [0, 1]),
        "ask_price": str(price + rng.choice([0.5, 1, 2, 0, -1])),
        "high_price": str(price + rng.choice([0, 1, 4, 9, -1])),
        "quote_volume": rng.choice(["0", "0", "5", "5.0", "80", "1200"]),
        "price_change_percent": rng.choice(["0", "1.5", "-1.5", "4"]),
        "trade_count": trade_count,
        "first_id": last_id - trade_count + 1,
        "last_id": rng.choice([last_id] * 15 + [-1]),
    }
    for column in record:
        if column != "symbol" and rng.random() < 0.04:
            record[column] = (
                rng.choice(EDGE_CASE_NUMBERS) if column in DECIMAL_COLUMNS else None
            )
    return record


def _generate_runs() -> list[tuple]:
    return [
        (1, START, None),
        (2, START + timedelta(hours=1, microseconds=5), ""),
        (3, START + timedelta(hours=1, microseconds=900_000), "2024-03-01"),
        (4, START + timedelta(hours=9), None),
        (5, START + timedelta(days=1, microseconds=-1), "2024-03-01"),
        (6, START + timedelta(hours=26), None),
    ]


def _generate_payload(rng: random.Random, tickers: list[dict]) -> str | None:
    records = [
        {
            field.json_name: row.get(field.column)
            for field in TICKER_FIELDS
            if rng.random() < 0.97
        }
        | rng.choice(
            [
                {},
                {},
                {"tier": 1},
                {"tier": 2.5},
                {"count": "12"},
                {"lastId": 1.5},
                {"lastPrice": 2e-07},
            ]
        )
        | rng.choice(
            [
                {},
                {},
                {"Symbol": "x"},
                {"limits": {"symbol": "y"}},
                {"tags": []},
                {"void": None},
            ]
        )
        | rng.choice(
            [{}, {}, {"closeTime": MIDNIGHT_MS + rng.randrange(80) * HOUR_MS + 7}]
        )
        for row in rng.sample(tickers, rng.randint(1, 9))
    ]
    valid_json = json.dumps(
        records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [valid_json] * 12
        + [
            None,
            "",
            valid_json[:-1],
            valid_json * 2,
            "[]",
            "null",
            "{}",
            '["x"]',
            "[{}, null]",
            "<p>",
        ]
    )


def _generate_responses(rng: random.Random, tickers: list[dict]) -> list[tuple]:
    rows = []
    for request_id in range(60):
        run_id = rng.choice([1, 2, 3, 4, 5, 99])
        sent_at = START + timedelta(days=1, seconds=-rng.choice([1, 100, 5000]))
        for attempt in range(1, rng.randint(1, 5) + 1):
            status = rng.choice([429, 503, None] + ([] if run_id == 4 else [200] * 4))
            rows += [
                (
                    request_id,
                    run_id,
                    attempt,
                    sent_at,
                    status,
                    _generate_payload(rng, tickers),
                )
            ] * rng.choice([1, 1, 2])
            sent_at += timedelta(seconds=rng.choice([0, 2, 60, 120, 120.000001, -1]))
    rng.shuffle(rows)
    return rows


def _dumps(rng: random.Random, tickers: list[dict]) -> list[tuple]:
    ingestion_times = [
        START + timedelta(days=1, microseconds=offset) for offset in (-1, 0, 250_000)
    ]
    rows = []
    for dump_id in range(-2, 60):
        payload = _generate_payload(rng, tickers)
        suffix = rng.choice(["", "", "%", "%\n", "\n% \r\n", "%%"])
        rows.append(
            (
                dump_id,
                "capture.json",
                rng.choice(ingestion_times),
                payload and payload + suffix,
            )
        )
    return rows
