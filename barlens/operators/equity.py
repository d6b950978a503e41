"""Mark each account's positions to market at the end of every trading day.

Trades and bars are first aggregated to daily grain. Every window is then bounded by the number of
days, regardless of how many input rows an account or a symbol has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit

from barlens.functions.formulas import aggregate, derive
from barlens.functions.times import to_calendar_date
from barlens.operators.bars import VERSION_COLUMN, valid_bars
from barlens.operators.exits import usable_trades
from barlens.operators.skew import join_lookup
from barlens.sources.workspace import pin

_HOLDING_KEY = ("account_id", "symbol")


def equity_curves(trades: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each account's daily cash, market value, profit and drawdown from its first trade on.

    A trading day is one with any trade or bar. Accounts start flat and pay no fees. A symbol
    with no close yet is valued at the account's own latest trade price for it.
    """
    close_agg = {"close": f"max_by(close, struct(bar_ts, {VERSION_COLUMN}))"}
    dated_df = valid_bars(deliveries).withColumn("day", to_calendar_date("bar_ts"))
    closes = pin(aggregate(dated_df, ["symbol", "day"], close_agg))
    flows = pin(_daily_flows(trades))
    calendar_df = closes.select("day").union(flows.select("day")).distinct()
    trading_days_df = calendar_df.filter(col("day") >= flows.agg(F.min("day")).scalar())
    days = sorted(day for (day,) in trading_days_df.collect())

    holding_window = f"OVER (PARTITION BY {', '.join(_HOLDING_KEY)} ORDER BY day)"
    holdings = derive(
        flows, {name: f"sum({name}) {holding_window}" for name in ("quantity", "cash")}
    )
    mark_prices = _forward_fill_days(closes, ["symbol"], days).select("_mark", "close")
    priced_holdings = join_lookup(
        _forward_fill_days(holdings, _HOLDING_KEY, days),
        mark_prices,
        "_mark",
        ["account_id"],
    )
    market_value = "quantity * coalesce(close, last_price)"
    account_aggs = {
        "trades": "sum(if(day = trade_day, trades, 0))",
        "cash": "sum(cash)",
        "market_value": f"sum({market_value})",
        "exposure": f"sum(abs({market_value}))",
    }
    account_window = "OVER (PARTITION BY account_id ORDER BY trade_day)"
    performance_exprs = {
        "day_profit": f"equity - lag(equity, 1, 0) {account_window}",
        "drawdown": f"greatest(max(equity) {account_window}, 0) - equity",
    }
    daily_totals = aggregate(priced_holdings, ["account_id", "trade_day"], account_aggs)
    return derive(daily_totals, {"equity": "cash + market_value"}, performance_exprs)


def _daily_flows(trades: DataFrame) -> DataFrame:
    columns = (
        "entry_id",
        *_HOLDING_KEY,
        "traded_at",
        "price",
        "double(side * quantity) AS quantity",
    )
    entries = (
        usable_trades(trades).filter("quantity > 0").selectExpr(*columns).distinct()
    )
    flow_aggs = {
        "trades": "count(*)",
        "quantity": "sum(quantity)",
        "cash": "-sum(quantity * price)",
        "last_price": "max_by(price, struct(traded_at, entry_id))",
    }
    return aggregate(
        entries.withColumn("day", to_calendar_date("traded_at")),
        [*_HOLDING_KEY, "day"],
        flow_aggs,
    )


def _forward_fill_days(
    df: DataFrame, keys: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Forward-fill each row over every ``trade_day`` from its own day until its key's next row."""
    next_day_expr = {
        "_next": f"lead(day) OVER (PARTITION BY {', '.join(keys)} ORDER BY day)"
    }
    fill_days = F.filter(
        lit(list(days)).cast("array<date>"),
        lambda day: (day >= col("day")) & (isnull("_next") | (day < col("_next"))),
    )
    filled_df = derive(df, next_day_expr).withColumn("trade_day", explode(fill_days))
    return derive(filled_df, {"_mark": "string(trade_day) || symbol"})
