"""Input table schemas and readers.

Each table is a Parquet file or folder named ``<table>.parquet`` in a single data folder. Log tables
have at-least-once delivery: rows with the same value in the first column are duplicates. In lookup
tables (lexicons, models, accounts and watch lists) the first column is unique. ``account_symbols``
and ``idiom_lexicon`` are optional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens.settings import max_batch_bytes
from barlens.sources.workspace import build_glob, list_matching_paths

OHLCV = ("open", "high", "low", "close", "volume")
OHLCV_SCHEMA = ", ".join(f"{name} double" for name in OHLCV)
BAR_SCHEMA = f"symbol string, bar_ts timestamp_ntz, {OHLCV_SCHEMA}"
ARTICLES_TYPE = (
    "array<struct<title: string, description: string, published_at: string>>"
)

# HTTP status codes at or above this value are failures.
FIRST_ERROR_STATUS = 400

SCHEMAS = {
    "price_bars": f"load_id bigint, {BAR_SCHEMA}, loaded_at timestamp_ntz",
    "price_ticks": """tick_id bigint, symbol string, tick_ts timestamp_ntz, price double,
        quantity bigint, received_at timestamp_ntz""",
    "price_fetches": """fetch_id bigint, symbol string, fetched_at timestamp_ntz, http_status int,
        failure string, body string""",
    "price_files": "file_id bigint, symbol string, saved_at timestamp_ntz, content string",
    "news_fetches": f"""fetch_id bigint, run_at timestamp_ntz, keyword string, source string,
        http_status int, articles {ARTICLES_TYPE}""",
    "word_lexicon": """word string, is_stop boolean, lemma string, valence double, boost double,
        negates boolean""",
    "model_registry": """model_id bigint, model_type string, feature_names array<string>,
        classifier_features array<string>, features_json string""",
    "model_scores": """score_id bigint, model_id bigint, symbol string, scored_at timestamp_ntz,
        probs array<double>, outcome int""",
    "trading_accounts": """account_id bigint, model_id bigint, max_position_size bigint,
        max_trades_per_day bigint""",
    "order_requests": """order_id bigint, account_id bigint, placed_at timestamp_ntz, symbol string,
        action string, quantity bigint, limit_price double, health_reading double""",
    "trade_history": """entry_id bigint, account_id bigint, trade_id string,
        traded_at timestamp_ntz, symbol string, action string, quantity bigint, price double,
        profit double, drawdown double""",
    "api_probes": """probe_id bigint, account_id bigint, endpoint string, probed_at timestamp_ntz,
        http_status int""",
    "account_symbols": "watch_id bigint, account_id bigint, symbol string",
    "idiom_lexicon": "phrase string, valence double",
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data folder."""
    return bool(list_matching_paths(spark, build_glob(data_dir, f"{name}.parquet")))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        build_glob(data_dir, f"{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with size-limited micro-batches."""
    # By default, Spark skips files more than a week older than the newest file.
    options = {"maxBytesPerTrigger": max_batch_bytes(spark), "maxFileAge": "36500d"}
    # The file source needs a glob pattern to accept a single file as well as a folder.
    pattern = build_glob(data_dir, f"{{{name}}}.parquet")
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)
