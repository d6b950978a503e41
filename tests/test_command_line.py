"""Tests for the command-line interface and settings validation."""

from __future__ import annotations

import pytest

from barlens.__main__ import main
from barlens.plans.catalog import PLANS
from barlens.settings import TradingRules


def test_list_describes_every_plan(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(PLANS)


def test_reloading_files_does_not_duplicate_imported_bars(spark, tmp_path, capsys):
    csv_path = tmp_path / "landing/symbol=ACME/history.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("date,open,high,low,close,volume\n2025-01-02,1,2,0.5,1.5,10\n")
    for _ in range(2):
        main(["load", "price_files", str(tmp_path / "landing"), str(tmp_path / "data")])
    main(["run", "csv_bar_import", str(tmp_path / "data")])
    assert capsys.readouterr().out.count("ACME") == 1


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "nonsense", "data"], "no plan called nonsense"),
        (["run", "pivot_points", "data", "--store", "kept"], "takes no --store"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err


def test_trading_rules_reject_invalid_values():
    with pytest.raises(ValueError, match="cool_down_seconds"):
        TradingRules(cool_down_seconds=0)
    with pytest.raises(ValueError, match="stop_loss"):
        TradingRules(stop_loss="half")
