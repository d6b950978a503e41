"""Small input tables covering edge cases. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from random import Random

# A Friday, so that the bars span a weekend and extend into the first ISO week of the next year.
START = datetime(2024, 12, 27, 9, 15)
NAN, INF = math.nan, math.inf

# Includes series both shorter and longer than the indicators' warm-up periods.
BAR_COUNTS = {
    "BIG": 420,
    "big": 103,
    "BIG ": 34,
    "": 28,
    "Ünï/1": 20,
    "S19": 19,
    "S4": 4,
    "S1": 1,
}
SYMBOLS = (*BAR_COUNTS, "BIG", "BIG", "BIG", "FLAT", "ZERO", "UNLISTED")
FAILURE_STATUSES = (None, 404, 500)

LEXICON = [
    # word, is_stop, lemma, valence, boost, negates
    ("the", True, None, None, None, None),
    ("but", True, None, None, None, None),
    ("not", True, None, None, None, True),
    ("never", False, None, None, None, True),
    ("no", None, None, -1.2, None, True),
    ("very", False, None, None, 0.293, False),
    ("barely", False, None, 0.0, -0.5, True),
    ("oddly", False, None, NAN, INF, None),
    ("good", False, None, 1.9, None, False),
    ("slim", False, None, 0.1, 0.4, None),
    ("bad", False, None, -2.5, None, False),
    ("doubt", False, None, -1.5, None, False),
    ("gains", False, "gain", None, None, None),
    ("gain", False, "good", 2.4, None, None),
    ("thee", False, "the", None, None, None),
    ("рост", False, None, 1.0, None, None),
]


def generate_all_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    return {
        "price_bars": to_delivery_log(_generate_bars(Random(1))),
        "price_ticks": to_delivery_log(_generate_ticks(Random(2))),
        "price_fetches": to_delivery_log(_generate_price_fetches(Random(3))),
        "price_files": to_delivery_log(_generate_price_files(Random(4))),
        "news_fetches": to_delivery_log(_generate_news_searches(Random(5))),
        "word_lexicon": LEXICON,
        "model_registry": _generate_models(),
        "model_scores": to_delivery_log(_scores(Random(6))),
        "trading_accounts": [
            (0, 0, 3, 8),
            (1, 0, None, None),
            (2, 1, 0, 0),
            (3, None, 50, 1000),
            (4, 99, -2, 2),
            (5, 2, 100, None),
        ],
        "order_requests": to_delivery_log(generate_orders(Random(7), 400)),
        "trade_history": to_delivery_log(_generate_trades(Random(8))),
        "api_probes": to_delivery_log(_generate_probes(Random(9))),
    }


def to_delivery_log(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend sequential IDs, duplicate every ninth row, and shuffle the result."""
    rows_with_ids = [(1000 + index, *row) for index, row in enumerate(rows)]
    log = rows_with_ids + rows_with_ids[::9]
    Random(0).shuffle(log)
    return log


def generate_orders(rng: Random, count: int) -> Iterator[tuple]:
    """Yield orders, mostly for account 0, with time gaps below, at and above the cool-down."""
    timestamp = START
    for _ in range(count):
        timestamp += timedelta(
            seconds=rng.choice([0, 0, 0.5, 1, 60, 299, 300, 301, 9000])
        )
        yield (
            rng.choice([0] * 8 + [1, 2, 3, 3, 4, 77]),
            timestamp,
            rng.choice([*SYMBOLS, None]),
            rng.choice(["BUY"] * 6 + ["SELL"] * 3 + ["buy", "SELL ", None]),
            rng.choice([1, 1, 1, 2, 2, 5, 0, -1, None]),
            rng.choice([None, None, 0.0, 101.5, -1.0, NAN, INF]),
            rng.choice([1.0] * 6 + [0.65, 0.649, None, NAN, -INF]),
        )


def _generate_bars(rng: Random) -> Iterator[tuple]:
    for symbol, count in BAR_COUNTS.items():
        close = 100.0
        for index in range(count):
            bar_ts = START + timedelta(hours=index - count // 2, microseconds=index % 2)
            open_price = close
            close = round(close + rng.choice([-0.3, -0.1, 0, 0.1, 0.3]), 1)
            high = close + rng.choice([0, 0.25, 0.5])
            low = close - rng.choice([0, 0.25, 0.5])
            volume = rng.choice([0.0, -1.0, 10.0, 25.0, 400.0])
            yield symbol, bar_ts, open_price, high, low, close, volume, bar_ts + timedelta(
                seconds=5
            )
            if index % 11 == 3:
                corrected_close = rng.choice(
                    [close + 0.2, close - 4, 0.0, NAN, INF, None]
                )
                yield symbol, bar_ts, open_price, high, low, corrected_close, 7.0, bar_ts + timedelta(
                    days=8
                )
    for index in range(60):
        bar_ts = START + timedelta(days=index - 55)
        yield "FLAT", bar_ts, 0.1, 0.1, 0.1, 0.1, 0.0, bar_ts
        yield "ZERO", bar_ts, 0.0, 0.0, 0.0, 0.0, 5.0, bar_ts
        yield "MINUS", bar_ts, -5.0, -4.0 + index % 3, -7.0 - index % 4, -5.0 - index % 5, 1.0, bar_ts
    yield "BIG", None, 1.0, 1.0, 1.0, 1.0, 1.0, START
    yield "BROKEN", START, 1.0, 1.0, 1.0, 1.0, None, START


def _generate_ticks(rng: Random) -> Iterator[tuple]:
    for _ in range(150):
        timestamp = START + timedelta(minutes=15 * rng.randrange(16))
        delay = timedelta(minutes=rng.choice([0, 1, 75, 120, 121, 300]))
        price = rng.choice([99.0, 100.0, 101.0, 102.5, 0.0, NAN, None])
        quantity = rng.choice([1, 30, None])
        traded_at = rng.choice([timestamp] * 9 + [None])
        yield rng.choice(SYMBOLS), traded_at, price, quantity, timestamp + delay


def _random_timestamp_string(rng: Random) -> str:
    iso_ts = (START + timedelta(hours=rng.randrange(30))).isoformat()
    variants = [
        iso_ts,
        iso_ts,
        f"{iso_ts}Z",
        f"{iso_ts}+05:30",
        f"{iso_ts}.25-01:00",
        iso_ts.replace("T", " "),
    ]
    return rng.choice([*variants, iso_ts[:10], "yesterday", "2024-13-40", ""])


def _record(rng: Random) -> object:
    close = rng.randrange(95, 105)
    record = {
        "date": _random_timestamp_string(rng),
        "open": close - 0.5,
        "high": close + 1,
    }
    record |= {"low": close - 1, "close": close, "volume": 1e3}
    overrides = [
        {"close": "100"},
        {"open": None},
        {"low": True},
        {"date": 20241227},
        {"note": [1]},
    ]
    edge_cases = [record | override for override in overrides] + [
        {k.upper(): v for k, v in record.items()},
        None,
        3,
    ]
    return rng.choice([record] * 24 + edge_cases)


def _generate_price_fetches(rng: Random) -> Iterator[tuple]:
    for _ in range(140):
        prices = [_record(rng) for _ in range(rng.choice([1, 3, 45]))]
        valid_body = json.dumps(
            {"timestamp": _random_timestamp_string(rng), "prices": prices}, indent=1
        )
        no_data_bodies = [
            "{}",
            '{"prices": []}',
            '{"prices": 7}',
            '{"timestamp": null}',
            "[]",
            "null",
        ]
        corrupt_bodies = [
            valid_body[:-9],
            f"{valid_body} trailing",
            "{'prices': []}",
            "<html>",
            "",
            None,
        ]
        yield (
            rng.choice([*SYMBOLS[:5], "BIG", "BIG", "UNLISTED"]),
            START + timedelta(hours=rng.randrange(40)),
            rng.choice([200] * 5 + [304, *FAILURE_STATUSES]),
            rng.choice([None, "timeout", "Timeout", "connection"]),
            rng.choice(
                [valid_body] * 14
                + [json.dumps({"prices": prices}), *no_data_bodies, *corrupt_bodies]
            ),
        )
    yield "UNREACHABLE", START, None, "timeout", None


def _generate_price_files(rng: Random) -> Iterator[tuple]:
    default_header = "date,open,high,low,close,volume"
    headers = [default_header] * 3 + [
        'volume,note,"close",low,high,open,date',
        f"{default_header},close",
    ]
    for _ in range(30):
        header = rng.choice(
            [*headers, default_header.title(), default_header.replace(",low", "")]
        )
        lines = [header]
        for _ in range(rng.choice([2, 50])):
            numbers = [str(rng.randrange(95, 105))] * 40 + [
                " 99.5 ",
                '"98"',
                "1e2",
                "-.5",
            ]
            values = {"date": _random_timestamp_string(rng), "note": '"up, then down"'}
            fields = (
                values.get(
                    name, rng.choice([*numbers, '"1,000"', "NaN", "1e999", "7d", ""])
                )
                for name in header.split(",")
            )
            line = ",".join(fields)
            lines.append(rng.choice([line] * 12 + ["", header, f"{line},1", "1,2"]))
        content = rng.choice(["\n", "\r\n"]).join([*lines, ""])
        saved_at = START + timedelta(days=rng.randrange(2))
        yield rng.choice(SYMBOLS), saved_at, rng.choice([content] * 10 + ["", None])


def _article(rng: Random) -> dict | None:
    words = [entry[0] for entry in LEXICON] + [
        "GOOD!",
        "(bad)",
        "year-end",
        "don't",
        "42",
        "…",
    ]
    text = rng.choice([" ", "\t", "\N{NO-BREAK SPACE}", " \n"]).join(
        rng.choices(words, k=12)
    )
    article = {
        "title": rng.choice(["Supermarkets", "NIFTY falls", "Weather", "", None]),
        "description": rng.choice([text] * 6 + [" ", "the", "", None]),
        "published_at": rng.choice(
            [_random_timestamp_string(rng)] * 4 + ["2024-01-01", None]
        ),
    }
    return rng.choice([article] * 9 + [None])


def _generate_news_searches(rng: Random) -> Iterator[tuple]:
    for run in range(50):
        for _ in range(rng.choice([1, 4])):
            articles = [_article(rng) for _ in range(3)]
            yield (
                START + timedelta(hours=1.5 * run),
                rng.choice(["market", "Market", "rates/bonds", " "]),
                rng.choice(["Wire", ""]),
                rng.choice(
                    FAILURE_STATUSES
                    if 20 <= run < 27
                    else [200] * 9 + [*FAILURE_STATUSES]
                ),
                rng.choice([articles] * 6 + [articles * 2, [None], [], None]),
            )


def _generate_models() -> list[tuple]:
    return [
        (
            0,
            "rf",
            ["close", "RSI", "rsi", "rsi", None, "symbol", "day_0"],
            ["adx"],
            None,
        ),
        (1, "gb", None, ["weekly_s1", "sr_position", "sentiment", "unknown"], "["),
        (2, None, None, None, '["obv", "target_multiclass"]'),
        (3, "rf", None, None, None),
        (4, "rf", [], ["adx"], None),
        (5, "rf", None, None, '["rsi", 1]'),
        (6, "rf", None, None, '["rsi"'),
        (7, "rf", None, None, '{"names": []}'),
        (8, "rf", None, None, "[]"),
    ]


def _scores(rng: Random) -> Iterator[tuple]:
    for _ in range(300):
        p_up = rng.choice([0.0, 0.1, 0.25, 0.5, 0.75, 0.8, 0.95, 1.0])
        invalid_probs = [
            None,
            [],
            [p_up],
            [p_up, None],
            [NAN, p_up],
            [-0.1, p_up],
            [0.1, 2.0, p_up],
            [p_up] * 4,
        ]
        yield (
            rng.choice([0] * 6 + [1, 2, 3, 5, 42]),
            rng.choice(SYMBOLS),
            START + timedelta(minutes=rng.choice([2.5, 100]) * rng.randrange(40)),
            rng.choice(
                [[1 - p_up, p_up]] * 20 + [[0.9, 0.0, p_up]] * 4 + invalid_probs
            ),
            rng.choice([int(p_up >= 0.5)] * 5 + [0, 1, -1, None]),
        )


def _generate_trades(rng: Random) -> Iterator[tuple]:
    for index in range(60):
        numeric_fields = rng.choices([0.25, 1.5, -0.75, 3.0, None, NAN, -INF], k=3)
        timestamp = START - timedelta(hours=7 * index, microseconds=index)
        symbol = rng.choice([*SYMBOLS, 'line\nbreak "quoted"', None])
        order = ("BUY", index % 3 or None)
        yield rng.choice(
            [0, 0, 1, 3, 77]
        ), f"t{index % 7}", timestamp, symbol, *order, *numeric_fields


def _generate_probes(rng: Random) -> Iterator[tuple]:
    for _ in range(60):
        yield (
            rng.choice([0, 0, 1, 3, 4, 77]),
            rng.choice(
                ["price_api", "price_api", "news_api", "calendar_api", "NEWS_API"]
            ),
            START + timedelta(minutes=rng.randrange(4)),
            rng.choice([200, 200, 200, 301, 399, 400, *FAILURE_STATUSES]),
        )
