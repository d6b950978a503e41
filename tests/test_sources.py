"""Tests for timestamp, response and file parsing, and for record rejection reasons.

The corrupt responses and files in these tests are synthetic.
"""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime

from pyspark.sql.functions import col

from barlens.functions.times import parse_iso_time
from barlens.jobs.bar_history import BarHistory
from barlens.plans.prices import (
    fetch_health_trail,
    price_feed_ingest,
    price_source_fallback,
)
from barlens.plans.streams import stream_price_ingest
from barlens.sources import landing
from barlens.sources.tables import read_table
from barlens.sources.workspace import create_small_df
from tests.support import make_input_df, write_table

NOON = datetime(2025, 1, 2, 12)
RECORD = {
    "date": "2025-01-02",
    "open": 1,
    "high": 2.5,
    "low": 0,
    "close": 2,
    "volume": 1e3,
}
HEADER = "date,open,high,low,close,volume"


def test_parse_iso_time_converts_to_utc_and_returns_null_for_invalid_input(strained):
    expected = {
        "2025-01-02": datetime(2025, 1, 2),
        "2025-01-02 12:00": NOON,
        "2025-01-02T12": NOON,
        "20250102T120000Z": NOON,
        "2025-01-02T17:30:00+05:30": NOON,
        "2025-01-02T11:30-0030": NOON,
        "2025-01-02T12:00:00,5": NOON.replace(microsecond=500_000),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "2025",
        "2025-1-2",
        "2025-02-30",
        "02/01/2025",
        "2025-01-02T25:00",
        "now",
        "",
        None,
    ]
    expected |= dict.fromkeys([*invalid, "2025-01-02T12:00:00 UTC", "2025-01-02\n"])
    input_df = create_small_df(strained, [(text,) for text in expected], "text string")
    assert (
        dict(input_df.select("text", parse_iso_time(col("text"))).collect()) == expected
    )


def test_every_input_bar_is_versioned_or_rejected(spark, odd_dir, store):
    raw_bars_df = read_table(spark, odd_dir, "price_bars")
    history = BarHistory(spark, store)
    history.merge(raw_bars_df)
    rejects_pdf = history.rejects.read().toPandas()
    version_count = history.bars.read().toPandas().versions.sum()
    assert set(rejects_pdf.problem) == {"no_time", "bad_number"}
    assert (
        version_count + len(rejects_pdf)
        == raw_bars_df.select("load_id").distinct().count()
    )


def save(path, text: str) -> None:
    path.parent.mkdir(parents=True)
    path.write_text(text)
    os.utime(path, (0, NOON.replace(tzinfo=UTC).timestamp()))


def test_landing_readers_load_files_as_input_table_rows(strained, tmp_path):
    body = json.dumps({"prices": [RECORD]}, indent=2)
    content = f"{HEADER}\n2025-01-02,1,2,3,4,5\n"
    article = {
        "title": "Up",
        "description": "good",
        "publishedAt": "2025-01-02",
        "author": "X",
    }
    partition = "run=20250102T120000/keyword=rates%2Fbonds/source=Wire"
    save(tmp_path / "price_fetches/symbol=007/a.json", body)
    save(tmp_path / "price_files/symbol=007/a.csv", content)
    save(
        tmp_path / "news_fetches" / partition / "a.json",
        json.dumps({"articles": [article]}),
    )
    expected = {
        "price_fetches": ("007", NOON, 200, None, body),
        "price_files": ("007", NOON, content),
        "news_fetches": (
            NOON,
            "rates/bonds",
            "Wire",
            200,
            [("Up", "good", "2025-01-02")],
        ),
    }
    for table_name, reader in landing.READERS.items():
        df = reader(strained, str(tmp_path / table_name))
        assert df.dtypes == make_input_df(strained, table_name, []).dtypes
        assert [row[1:] for row in df.collect()] == [expected[table_name]]


def test_duplicate_json_keys_are_tolerated_in_new_sessions(spark, tmp_path):
    bar = json.dumps(RECORD)
    bodies = [
        f'{{"note":1,"note":2,"prices":[{bar}]}}',
        f'{{"prices":[{bar},{{"x":1,"x":2}}]}}',
    ]
    rows = [(i, f"S{i}", NOON, 200, None, body) for i, body in enumerate(bodies)]
    write_table(tmp_path, "price_fetches", rows)
    for plan in (price_feed_ingest, stream_price_ingest):
        assert [
            row.close for row in plan(spark.newSession(), str(tmp_path)).collect()
        ] == [2, 2]
    health_df = fetch_health_trail(spark.newSession(), str(tmp_path))
    assert [row.outcome for row in health_df.collect()] == ["ok", "ok"]
