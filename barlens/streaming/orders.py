"""Apply risk checks to a stream of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlens.functions.formulas import aggregate
from barlens.operators import risk
from barlens.settings import DEFAULT_RULES, TradingRules
from barlens.sources.layout import PartitionLayout
from barlens.sources.stored import KeyedTable
from barlens.sources.tables import SCHEMAS
from barlens.sources.workspace import pin


class OrderGate:
    """Maintains one risk decision per order, as if all orders had arrived in event-time order.

    Account state between batches is stored in ``fills``: the few orders that were ever accepted,
    each with its current decision and the resulting position and daily trade count. Each batch
    replays an affected account's orders, starting from its earliest order in the batch. A
    late-arriving order can therefore change later decisions; ``jobs.trading.OrderDesk`` is the
    variant whose decisions are final.
    """

    def __init__(
        self, store: str, accounts_df: DataFrame, rules: TradingRules = DEFAULT_RULES
    ) -> None:
        self.accounts, self.rules = accounts_df, rules
        self.decisions, self.fills = (
            KeyedTable(
                accounts_df.sparkSession,
                f"{store}/{name}",
                f"{SCHEMAS['order_requests']}, {risk.VERDICT_SCHEMA}",
                layout=PartitionLayout("placed_at", "account_id"),
                keys=["placed_at", "order_id"],
            )
            for name in ("gate_decisions", "gate_fills")
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.fills.exists():
            self._rewind_and_judge(batch_df)
        else:
            self.fills.upsert(risk.accepted_only(self._judge(batch_df)))

    def _judge(
        self, orders_df: DataFrame, holdings_df: DataFrame | None = None
    ) -> DataFrame:
        return self.decisions.upsert(
            risk.gate_orders(orders_df, self.accounts, holdings_df, self.rules)
        )

    def _rewind_and_judge(self, batch_df: DataFrame) -> None:
        start_times_df = pin(
            aggregate(batch_df, ["account_id"], {"start": "min(placed_at)"})
        )
        replay_df = self.decisions.revisions_since(start_times_df)
        # The cool-down rate-limits each account's fills, so this join has no hot key.
        fills_df = pin(
            self.fills.of_keys(start_times_df).read(
                lambda df: df.join(start_times_df, "account_id")
            )
        )
        holdings_df = risk.holdings_after(fills_df.filter("placed_at < start"))
        decisions_df = self._judge(
            pin(batch_df.union(replay_df.select(*batch_df.columns))), holdings_df
        )
        revised_fills_df = decisions_df.join(
            fills_df.filter("placed_at >= start"), "order_id", "left_semi"
        )
        self.fills.upsert(
            risk.accepted_only(decisions_df).unionByName(revised_fills_df).distinct()
        )
