"""Technical indicators, as studies that can be added together and computed in one pass.

Periods count bars, not time, and an indicator is null during its warm-up. The definitions are
those of Wilder (RSI, ATR, ADX), Appel (MACD), Lambert (CCI), Granville (OBV), Chaikin (A/D) and
Bollinger. Helper column names include their period, so different periods can be combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from barlens.functions.formulas import FLOAT_TOLERANCE, comparison_sign, ratio_or_zero
from barlens.functions.price_levels import typical_price
from barlens.operators.studies import (
    BAR_NO,
    Smoothing,
    Study,
    lag_expr,
    mask_warmup,
    last_bar_no_where,
    rolling_expr,
)

AVERAGE_PERIODS = (5, 10, 20, 50, 100, 200)

# Spark recomputes a sliding frame for every row, so long sums are built from blocks of this size.
_SMA_BLOCK_SIZE = 20

# Add this to a study to make the previous bar's prices available to it.
_PREVIOUS_BAR = Study(
    {}, [{f"_last_{p}": lag_expr(p) for p in ("high", "low", "close")}], before=1
)
_TRUE_RANGE = mask_warmup(
    2, "greatest(high - low, abs(high - _last_close), abs(low - _last_close))"
)


def sma(periods: Sequence[int] = AVERAGE_PERIODS) -> Study:
    """Build ``sma_<n>``, the simple moving average of the last n closes."""
    return sum(map(_sma_study, periods), Study({}))


def ema(periods: Sequence[int] = AVERAGE_PERIODS) -> Study:
    """Build ``ema_<n>``, the EMA of the close with alpha 2/(n+1), seeded with the SMA at bar n."""
    averages = {f"_ema_{n}": _exponential_smoothing("close", n, n) for n in periods}
    return Study(
        {f"ema_{n}": mask_warmup(n, f"_ema_{n}") for n in periods},
        smoothings=[averages],
    )


def crosses(fast: int = 10, slow: int = 20) -> Study:
    """Build ``sma_cross`` and ``ema_cross``: 1 if the fast average is above the slow, else -1."""
    flags = {
        f"{kind}_cross": comparison_sign(f"${kind}_{fast}", f"${kind}_{slow}")
        for kind in ("sma", "ema")
    }
    return (sma([fast, slow]) + ema([fast, slow])).then(flags)


def rsi(period: int = 14) -> Study:
    """Build ``rsi``: smoothed gains as a percentage of smoothed gains plus losses; 0 if none."""
    gain, loss = f"_gain_{period}", f"_loss_{period}"
    averages = {
        gain: _wilder_smoothing("greatest(close - _last_close, 0)", period, period + 1),
        loss: _wilder_smoothing("greatest(_last_close - close, 0)", period, period + 1),
    }
    rsi_expr = "100 * " + ratio_or_zero(gain, f"{gain} + {loss}")
    return _PREVIOUS_BAR + Study(
        {"rsi": mask_warmup(period + 1, rsi_expr)},
        marks={"_changed_at": last_bar_no_where("close != _last_close")},
        smoothings=[
            {
                name: replace(smoothing, clock="_changed_at")
                for name, smoothing in averages.items()
            }
        ],
    )


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Study:
    """Build ``macd``, ``macd_signal`` and ``macd_hist``. Both EMAs are seeded at bar ``slow``."""
    fast_ema = f"_ema_{fast}_from_{slow}"
    slow_ema = f"_ema_{slow}"
    macd_line = f"{fast_ema} - {slow_ema}"
    signal_line = f"_macd_signal_{fast}_{slow}_{signal}"
    first_bar = slow + signal - 1
    layers = [
        {
            fast_ema: _exponential_smoothing("close", fast, slow),
            slow_ema: _exponential_smoothing("close", slow, slow),
        },
        {signal_line: _exponential_smoothing(macd_line, signal, first_bar)},
    ]
    outputs = {
        "macd": macd_line,
        "macd_signal": signal_line,
        "macd_hist": f"{macd_line} - {signal_line}",
    }
    return Study(
        {name: mask_warmup(first_bar, expr) for name, expr in outputs.items()},
        smoothings=layers,
    )


def momentum(period: int = 10) -> Study:
    """Build ``mom`` and ``roc``: the change in close over the period, in points and in percent."""
    lagged_close = f"_close_{period}_ago"
    outputs = {
        "mom": f"close - {lagged_close}",
        "roc": mask_warmup(
            period + 1, f"coalesce((try_divide(close, {lagged_close}) - 1) * 100, 0)"
        ),
    }
    return Study(outputs, [{lagged_close: lag_expr("close", period)}], before=period)


def obv() -> Study:
    """Build ``obv``: cumulative volume, signed by the direction of the close."""
    signed_volume = f"volume * if({BAR_NO} = 1, 1, sign(close - _last_close))"
    return _PREVIOUS_BAR + Study({"obv": "_obv"}, totals={"_obv": signed_volume})


def accumulation() -> Study:
    """Build ``ad``: cumulative volume, weighted from -1 to 1 by the close's position in the bar."""
    money_flow_volume = (
        "if(high > low, volume * ((close - low) - (high - close)) / (high - low), 0)"
    )
    return Study({"ad": "_ad"}, totals={"_ad": money_flow_volume})


def atr(period: int = 14) -> Study:
    """Build ``atr``, the smoothed true range, and ``natr``, ATR as a percentage of the close."""
    atr_col = f"_atr_{period}"
    outputs = {
        "atr": mask_warmup(period + 1, atr_col),
        "natr": mask_warmup(period + 1, ratio_or_zero(f"100 * {atr_col}", "close")),
    }
    layer = {atr_col: _wilder_smoothing(_TRUE_RANGE, period, period + 1)}
    return _PREVIOUS_BAR + Study(outputs, smoothings=[layer])


def adx(period: int = 14) -> Study:
    """Build ``adx``, the smoothed directional movement index (DX), from 0 to 100.

    DX is undefined only until prices first move, when its average is still 0. Treating it as 0
    is therefore equivalent to skipping it.
    """
    plus_dm, minus_dm, adx_col = (
        f"_{part}_{period}" for part in ("plus", "minus", "adx")
    )
    up_move = "high - _last_high"
    down_move = "_last_low - low"
    moves = {
        plus_dm: f"if({up_move} > greatest({down_move}, 0), {up_move}, 0)",
        minus_dm: f"if({down_move} > greatest({up_move}, 0), {down_move}, 0)",
    }
    marks = {
        "_moved_at": last_bar_no_where(f"{moves[plus_dm]} + {moves[minus_dm]} > 0"),
        "_ranged_at": last_bar_no_where(f"{_TRUE_RANGE} > 0"),
    }
    dx_expr = f"if(_ranged_at > 0, 100 * try_divide(abs({plus_dm} - {minus_dm}), {plus_dm} + {minus_dm}), 0)"
    decay = 1 - 1 / period
    layers = [
        {
            name: Smoothing(move, decay, period, "_moved_at")
            for name, move in moves.items()
        },
        {adx_col: _wilder_smoothing(dx_expr, period, 2 * period)},
    ]
    return _PREVIOUS_BAR + Study(
        {"adx": mask_warmup(2 * period, adx_col)}, marks=marks, smoothings=layers
    )


def cci(period: int = 14) -> Study:
    """Build ``cci``: typical price minus its mean, in units of 0.015 mean absolute deviations."""
    mean = f"_typical_mean_{period}"
    deviation = f"_typical_deviation_{period}"
    prices = [
        "_typical",
        *(lag_expr("_typical", offset) for offset in range(1, period)),
    ]
    deviation_sum = " + ".join(f"abs({price} - {mean})" for price in prices)
    layers = [
        {
            "_typical": typical_price(),
            mean: rolling_expr(f"avg({typical_price()})", period),
        },
        {deviation: f"({deviation_sum}) / {period}"},
    ]
    is_flat = f"{deviation} <= {FLOAT_TOLERANCE} * abs({mean})"
    cci_expr = f"if({is_flat}, 0, try_divide(_typical - {mean}, 0.015 * {deviation}))"
    return Study({"cci": mask_warmup(period, cci_expr)}, layers, before=period - 1)


def bollinger(period: int = 20, num_stddev: float = 2.0) -> Study:
    """Build ``bb_upper``, ``bb_middle``, ``bb_lower`` and the bands' relative ``bb_width``."""
    stddev_col = f"_deviation_{period}"
    stddev_study = Study(
        {}, [{stddev_col: rolling_expr("stddev_pop(close)", period)}], before=period - 1
    )
    middle = f"$sma_{period}"
    half_width = f"{num_stddev} * {stddev_col}"
    bands = {
        "bb_upper": f"{middle} + {half_width}",
        "bb_middle": middle,
        "bb_lower": f"{middle} - {half_width}",
        "bb_width": f"try_divide(2 * {half_width}, {middle})",
    }
    return (sma([period]) + stddev_study).then(bands)


def volume_trend(period: int = 20) -> Study:
    """Build ``volume_trend``: volume relative to its trailing mean; null where the mean is 0."""
    mean = f"_mean_volume_{period}"
    outputs = {"volume_trend": mask_warmup(period, f"try_divide(volume, {mean})")}
    return Study(
        outputs, [{mean: rolling_expr("avg(volume)", period)}], before=period - 1
    )


def market_conditions(strong_trend_adx: float = 30.0) -> Study:
    """Build ``volatility``, the ATR relative to the close, and ``trend``, from -1 to 1.

    The trend's strength comes from ADX and its sign from the 20-bar and 50-bar SMAs. Both outputs
    are 0 on a symbol's first bar.
    """
    strength = f"if($adx >= {strong_trend_adx}, 1, $adx / {strong_trend_adx})"
    direction = comparison_sign("$sma_20", "$sma_50")
    outputs = {
        "volatility": f"if({BAR_NO} = 1, 0, try_divide($atr, close))",
        "trend": f"if({BAR_NO} = 1, 0, {direction} * {strength})",
    }
    return (atr() + adx() + sma([20, 50])).then(outputs)


def all_indicators() -> Study:
    """Combine every momentum, volume, volatility and trend indicator, using default periods."""
    oscillators = rsi() + macd() + momentum() + cci()
    averages = sma() + ema() + crosses() + bollinger()
    return oscillators + obv() + accumulation() + atr() + adx() + averages


def _sma_study(period: int) -> Study:
    """Build one SMA from a rolling sum of the latest closes plus lagged sums of full blocks."""
    tail_size = period % _SMA_BLOCK_SIZE or _SMA_BLOCK_SIZE
    total = f"_total_{period}"
    sums = {
        f"_sum_{n}": rolling_expr("sum(close)", n)
        for n in (tail_size, min(period, _SMA_BLOCK_SIZE))
    }
    blocks = (
        lag_expr(f"_sum_{_SMA_BLOCK_SIZE}", offset)
        for offset in range(tail_size, period, _SMA_BLOCK_SIZE)
    )
    layers = [sums, {total: " + ".join([f"_sum_{tail_size}", *blocks])}]
    mean = mask_warmup(period, f"{total} / {period}")
    return Study({f"sma_{period}": mean}, layers, before=period - 1)


def _exponential_smoothing(value: str, period: int, seed_bar: int) -> Smoothing:
    return Smoothing.average(value, period, 2 / (period + 1), seed_bar)


def _wilder_smoothing(value: str, period: int, seed_bar: int) -> Smoothing:
    return Smoothing.average(value, period, 1 / period, seed_bar)
