"""A small market dataset full of edge cases. All rows, including the corrupted payloads, are synthetic test data.

Series have from one to dozens of rows per day with gaps in between, so most window frames cross midnight.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.functions.times import MINUTE_MS, epoch_micros
from wickline.plans import CAPTURED_AT, PREVIOUS_RUN_AT
from wickline.schemas import FEATURES, OHLCV, PRICES
from wickline.sources.inputs import INPUT_SCHEMAS

NOW_MS = epoch_micros(CAPTURED_AT) // 1_000
SYMBOLS = [
    "AB/CD",
    "AB_CD",
    "ab/cd",
    " AB/CD ",
    "",
    "星/CD",
    'A,"B"/C%41+',
    "\U0001f600/X",
    "～" * 40 + "/X",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.5]
NON_NUMERIC_VALUES = ["1.5", "NaN", "-Infinity", [1]]
LABELS = ["UP"] * 8 + ["DOWN"] * 8 + ["UNKNOWN", "ERROR", "up", "", "HOLD", None]

BAD_RESPONSES = [
    (None, None),
    (200, None),
    (200, ""),
    (200, "null"),
    (200, '{"code":-1}'),
    (200, '[[1751284800000,"1.0"'),
    (200, '[[1751284800000,"1","1","1","1","1"]] and more'),
    (200, "[null]"),
    (200, "[1,2]"),
    (200, '["[1751284800000,1,1,1,1,1]"]'),
    (429, '[[1751284800000,"1","1","1","1","1"]]'),
    (502, "<html></html>"),
]
BAD_PAYLOADS = [
    None,
    b"",
    b"17",
    b"null",
    b"[{}]",
    b"{}",
    b"{} {}",
    b'{"symbol":"A"',
    b'{"symbol":"\xff"}',
    b"{'a':1}",
]


def datetime_from_millis(millis: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
        milliseconds=millis, microseconds=micros
    )


def _generate_candles(rng: random.Random, length: int) -> list[tuple[int, list[float]]]:
    """Generate runs of one-minute candles ending near `NOW_MS`, separated by gaps of minutes to days."""
    candles = []
    millis = NOW_MS + 3 * MINUTE_MS
    close = 100.0
    while len(candles) < length:
        for _ in range(rng.choice([1, 1, 2, 7, 19, 20, 45]) if candles else 30):
            millis -= MINUTE_MS
            open_price = close
            close = round(close + rng.choice([-1, -0.25, 0, 0.25, 1]) * rng.random(), 3)
            prices = [
                open_price,
                max(open_price, close) + 0.5,
                min(open_price, close) - 0.5,
                close,
            ]
            candles.append((millis, [*prices, rng.randint(0, 9) * 1000.005]))
        millis -= rng.choice([3, 700, 1_440, 4_000]) * MINUTE_MS
    return candles[:length][::-1]


def _corrupt_values(
    rng: random.Random,
    values: list,
    probability: float,
    replacements: list = EDGE_CASE_NUMBERS,
) -> list:
    return [
        rng.choice(replacements) if rng.random() < probability else value
        for value in values
    ]


def _generate_history(rng: random.Random, market: dict) -> list[tuple]:
    records = []
    for symbol, candles in [
        *market.items(),
        (None, market["AB/CD"][:3]),
        ("OLD/X", [(-90_000, [1.0] * 5)]),
    ]:
        for index, (millis, values) in enumerate(candles):
            for version in range(rng.choice([1] * 8 + [2, 3])):
                is_late = symbol != "AB/CD" and rng.random() < 0.01
                is_new = is_late or (index > len(candles) - 40 and rng.random() < 0.2)
                open_time = (
                    None
                    if rng.random() < 0.01
                    else datetime_from_millis(
                        millis + (17 if rng.random() < 0.02 else 0)
                    )
                )
                revised_prices = [value + version for value in values[:1] + values[3:4]]
                ohlcv = _corrupt_values(
                    rng,
                    [revised_prices[0], *values[1:3], revised_prices[1], values[4]],
                    0.008,
                )
                loaded_at = PREVIOUS_RUN_AT + timedelta(
                    seconds=rng.randint(0, 2) if is_new else -rng.randint(1, 9)
                )
                records.append(
                    (
                        symbol,
                        open_time,
                        *ohlcv,
                        datetime_from_millis(millis + 59_999),
                        1.0,
                        1,
                        1.0,
                        1.0,
                        loaded_at,
                    )
                )
    records.sort(key=lambda record: record[-1])
    rows = [(row_id * 7, *record) for row_id, record in enumerate(records)]
    return rows + rng.sample(rows, 30)


def _generate_kline(rng: random.Random, millis: int, values: list[float]) -> list:
    kline = [
        millis,
        *map(str, values),
        millis + 59_999,
        12.5,
        rng.randint(0, 9),
        "1e2",
        "3",
        "0",
    ]
    kline = _corrupt_values(
        rng, kline, 0.02, [None, "n/a", "NaN", "Infinity", "", "2.5", "1d", True]
    )
    return kline[: rng.randint(0, 7)] if rng.random() < 0.04 else kline


def _generate_pages(rng: random.Random, market: dict) -> list[tuple]:
    rows = []
    for crawl_id in range(40):
        symbol = SYMBOLS[crawl_id % len(SYMBOLS)]
        interval = rng.choice(["1m", "1m", "1m", "1h"])
        candles = market[symbol][rng.randrange(5) :][: rng.choice([0, 20, 40, 50, 70])]
        for start in range(0, len(candles) + rng.randint(0, 1), 20):
            klines = [
                _generate_kline(rng, *candle) for candle in candles[start : start + 20]
            ]
            if klines and rng.random() < 0.2:
                klines.append([*klines[0][:1], "7", "7", "7", "7", "7"])
            rows.append(
                (
                    len(rows),
                    crawl_id,
                    symbol,
                    interval,
                    20,
                    None,
                    CAPTURED_AT,
                    200,
                    json.dumps(klines),
                )
            )
        if crawl_id < len(BAD_RESPONSES):
            rows.append(
                (
                    len(rows),
                    crawl_id,
                    symbol,
                    interval,
                    20,
                    None,
                    CAPTURED_AT,
                    *BAD_RESPONSES[crawl_id],
                )
            )
    return rows + rng.sample(rows, 10)


def _generate_arrivals(rng: random.Random, market: dict) -> list[tuple]:
    """Generate (symbol, exchange, event time, open time, OHLCV) samples in arrival order. Some arrive late."""
    samples = []
    for symbol, candles in market.items():
        for millis, values in candles:
            for sample_index in range(rng.choice([0, 1, 1, 1, 2, 3])):
                event_time = datetime_from_millis(
                    millis + rng.choice([0, 0, 30_000, 59_999]),
                    rng.choice([0, 0, 1, 999]),
                )
                arrival_ms = millis + rng.choice([0] * 25 + [5, 3_000]) * MINUTE_MS
                open_ms = rng.choice([millis] * 60 + [0, millis // 1_000, -MINUTE_MS])
                ohlcv = [
                    *values[:3],
                    values[3] + sample_index / 8,
                    values[4] + sample_index % 2,
                ]
                samples.append(
                    (
                        arrival_ms,
                        symbol,
                        rng.choice(["east", "", "East"]),
                        event_time,
                        open_ms,
                        ohlcv,
                    )
                )
    return [sample[1:] for sample in sorted(samples, key=lambda sample: sample[0])]


def _generate_polls(rng: random.Random, market: dict) -> list[tuple]:
    rows = []
    for poll_id, (symbol, exchange, event_time, open_ms, values) in enumerate(
        _generate_arrivals(rng, market)
    ):
        response = (
            200,
            json.dumps(
                [
                    _generate_kline(rng, open_ms, values),
                    *rng.choice([[], [], [[1]], [5]]),
                ]
            ),
        )
        rows.append(
            (
                poll_id,
                symbol,
                exchange,
                event_time,
                *(rng.choice(BAD_RESPONSES) if poll_id % 15 == 0 else response),
            )
        )
    return rows + rng.sample(rows, 20)


def _generate_messages(rng: random.Random, market: dict) -> list[tuple]:
    rows = []
    for offset, (symbol, exchange, event_time, open_ms, values) in enumerate(
        _generate_arrivals(rng, market)
    ):
        naive_iso = event_time.replace(tzinfo=None).isoformat()
        aware_iso = event_time.astimezone(timezone(timedelta(hours=-2))).isoformat()
        message = {
            "symbol": rng.choice([symbol] * 80 + [None, 42, "NaN"]),
            "exchange": exchange,
            "@timestamp": rng.choice(
                [f"{naive_iso}Z"] * 9 + [naive_iso, aware_iso, "", "soon", None]
            ),
            "timestamp_ms": rng.choice(
                [open_ms] * 60 + [None, str(open_ms), open_ms + 0.5]
            ),
            **dict(
                zip(
                    OHLCV,
                    _corrupt_values(
                        rng, values, 0.012, EDGE_CASE_NUMBERS + NON_NUMERIC_VALUES
                    ),
                    strict=True,
                )
            ),
            "extra": {"close": "ignored"},
        }
        payload = json.dumps(
            message, ensure_ascii=offset % 2 == 0, indent=rng.choice([None, 1])
        ).encode()
        payload = rng.choice(BAD_PAYLOADS) if offset % 25 == 0 else payload
        rows.append(
            (
                offset * 3,
                offset % 3,
                offset // 3,
                event_time + timedelta(seconds=rng.randint(-2, 60)),
                payload,
            )
        )
    return rows


def _generate_predictions(rng: random.Random, market: dict) -> list[tuple]:
    documents = [
        (
            *_corrupt_values(
                rng, [symbol, exchange, event_time, open_ms], 0.02, [None]
            ),
            *_corrupt_values(rng, values, 0.03),
            rng.choice(LABELS),
        )
        for symbol, exchange, event_time, open_ms, values in _generate_arrivals(
            rng, market
        )
    ]
    documents += [
        ("NO/CLOCK", None, None, NOW_MS, *[1.0] * 5, "UP"),
        *documents[100:160],
        *documents[-30:],
    ]
    return [(doc_id * 5, *document) for doc_id, document in enumerate(documents)]


def _generate_history_files(market: dict) -> list[tuple]:
    lines = "".join(
        f"{millis},{','.join(map(str, values))}\n" for millis, values in market["AB/CD"]
    )
    header = "timestamp,open,high,low,close,volume"
    times = [
        "2025-03-09",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00.9996Z",
        "2025-02-30",
        "2025-3-9",
        " 17",
        "-5",
    ]
    contents = {
        "AB_CD_1m.csv": f"{header}\n{lines}{lines}",
        "times_1m.csv": f"﻿{header}\r\n"
        + "".join(f"{time},1,2,3,4,5\r\n" for time in times),
        "_hidden a+b%41:*~.csv": f"\n\n{header}\n\n5,1,2\n \n6,n/a,NaN,inf,1d,,7,8\n{header}\n",
        "星_X_1m.csv": 'note,"symbol",volume,close,low,high,open,open_time\n'
        '"a, ""b""","C,D ",1,2,3,4,"5",6\n,,1,2,3,4,5,7',
        "NOUNDERSCORE.csv": f"{header}\n1,1e3,.5,-2.,+1,0",
        f"{'星' * 80}_1m.csv": f"{header}\n1,2,3,4,5,6",
        "header_only.csv": header,
        "wrong_case.csv": "timestamp,Open,high,low,close, volume\n1,2,3,4,5,6\n",
        "late_header.csv": f"1,2,3,4,5,6\n{header}\n1,2,3,4,5,6\n",
        "blank.csv": "\r\n\n",
        "empty.csv": "",
        "lost.csv": None,
        "other.CSV": f"{header}\n1,2,3,4,5,6\n",
        "draft.csv.tmp": f"{header}\n1,2,3,4,5,6\n",
    }
    return [(name, CAPTURED_AT, content) for name, content in contents.items()]


def _generate_models(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    scalers, nodes = [], []
    for name, features in (("prices", PRICES), ("features", FEATURES)):
        for input_no, feature in enumerate(features):
            center, scale = (
                (0.001, 0.004) if feature in ("returns", "volatility") else (100.0, 3.0)
            )
            scalers.append((len(scalers), name, input_no, feature, center, scale))
        for tree_no in range(5):
            node_queue = [0]
            for node_no in node_queue:
                is_leaf = node_no > 6 or rng.random() < 0.2
                nodes.append(
                    (
                        len(nodes),
                        name,
                        tree_no,
                        node_no,
                        -1 if is_leaf else rng.randrange(4),
                        rng.gauss(0, 1),
                    )
                )
                node_queue += [] if is_leaf else [2 * node_no + 1, 2 * node_no + 2]
    return scalers, nodes


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, in random order."""
    rng = random.Random(seed)
    lengths = [400, 120, 90, 25, 60, 150, 24, 70, 70]
    market = {
        symbol: _generate_candles(rng, length)
        for symbol, length in zip(SYMBOLS, lengths, strict=True)
    }
    scalers, nodes = _generate_models(rng)
    symbol_lists = [
        None,
        "",
        " ab/cd,\tAB/CD ,, ø/x/y\n,AB/CD",
        "星/CD,NO/CLOCK,NO/DATA,AB_CD,",
    ]
    cursors = [("AB/CD", market["AB/CD"][index][0]) for index in (30, 200, 200)]
    cursors += [
        ("AB_CD", None),
        ("ab/cd", 2 * NOW_MS),
        ("NO/DATA", 1),
        ("", market[""][9][0] + 1),
    ]
    tables = {
        "candle_history": _generate_history(rng, market),
        "kline_pages": _generate_pages(rng, market),
        "kline_polls": _generate_polls(rng, market),
        "crawl_cursors": [(*cursor, CAPTURED_AT) for cursor in cursors],
        "history_files": _generate_history_files(market),
        "watchlists": [
            (
                list_id,
                ("crawler", "producer", "Crawler")[list_id % 3],
                symbols,
                rng.choice([None, "1h"]),
                CAPTURED_AT,
            )
            for list_id, symbols in enumerate(symbol_lists * 6)
        ],
        "candle_messages": _generate_messages(rng, market),
        "predictions": _generate_predictions(rng, market),
        "model_scalers": scalers,
        "model_nodes": nodes,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write the tables as Parquet and return the output directory."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
