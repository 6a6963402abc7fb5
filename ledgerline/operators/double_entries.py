"""Pair chat uploads with invoices of the same purchase that came another way.

Such receipts have other bytes and other ids. They agree in account and day, and
nearly in amount. The closest ones are paired first, each receipt once.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import MONEY
from .identities import link_identities

NEAR = 100  # in hundredths: only amounts that differ by less can be the same purchase
_DAY = ["account_id", "date"]
_PAIR = "chat_order_id string, invoice_order_id string, account_id bigint, date date, cents bigint, claimed_twice boolean"


class _Free:
    """Unpaired invoices of one amount: per identity group a stack, and a heap of the stacks' first ids."""

    def __init__(self):
        self.stacks = defaultdict(list)
        self.heads = []

    def add(self, order_id: str, group: str) -> None:
        """Add an invoice; they must come in descending order of id, before any is taken."""
        self.stacks[group].append(order_id)

    def close(self) -> None:
        self.heads = [(ids[-1], group) for group, ids in self.stacks.items()]
        heapq.heapify(self.heads)

    def first(self, group: str) -> str | None:
        """The smallest id outside ``group``."""
        top = self.heads[:1]
        others = self.heads[1:3] if top and top[0][1] == group else top
        return min(others)[0] if others else None

    def take(self, group: str) -> None:
        """Remove what ``first`` gave."""
        aside = heapq.heappop(self.heads) if self.heads[0][1] == group else None
        _, owner = heapq.heappop(self.heads)
        self.stacks[owner].pop()
        if self.stacks[owner]:
            heapq.heappush(self.heads, (self.stacks[owner][-1], owner))
        if aside:
            heapq.heappush(self.heads, aside)


def pair_closest(rows: pd.DataFrame) -> pd.DataFrame:
    """Pair the receipts of one account and day: closest first, then by chat id and invoice id.

    Goes through the differences from zero up. Within one, each chat receipt in
    turn takes the smallest free id, so no list of all possible pairs is needed.
    """
    rows = rows.sort_values("order_id", ascending=False)
    free, claimed, chats = defaultdict(_Free), {}, []
    for order_id, cents, group, chat, claim in zip(rows.order_id, rows.cents, rows.group_id, rows.chat, rows.claimed):
        claimed[order_id] = claim
        if chat:
            chats.append((order_id, cents, group))
        else:
            free[cents].add(order_id, group)
    for shelf in free.values():
        shelf.close()
    chats.reverse()
    pairs = []
    for difference in range(NEAR):
        left = []
        for order_id, cents, group in chats:
            near = [(found, at) for at in {cents - difference, cents + difference} if at in free
                    for found in [free[at].first(group)] if found is not None]
            if near:
                invoice, at = min(near)
                free[at].take(group)
                pairs.append((order_id, invoice, difference, claimed[order_id] and claimed[invoice]))
            else:
                left.append((order_id, cents, group))
        chats = left
    out = pd.DataFrame(pairs, columns=["chat_order_id", "invoice_order_id", "cents", "claimed_twice"])
    return out.assign(account_id=rows.account_id.iloc[0], date=rows.date.iloc[0])[
        ["chat_order_id", "invoice_order_id", "account_id", "date", "cents", "claimed_twice"]]


def double_entries(ledger: DataFrame) -> DataFrame:
    """Pairs of a chat receipt and another receipt for what looks like one purchase.

    Skipped and failed receipts, and those without a date or an amount, are left
    out; so are pairs that share bytes or a file name, which the identity groups
    already show. A day's receipts are cut where two neighbouring amounts are too
    far apart to pair, and only stretches with both kinds of receipt are searched.
    """
    cents = (F.coalesce("pdf_amount", "listing_amount") * 100).cast("bigint")
    rows = (ledger.where("date is not null and status not in ('skipped', 'failed')")
            .select("order_id", *_DAY, cents.alias("cents"), F.col("order_id").startswith("TG").alias("chat"),
                    F.col("status").isin("verified", "drafted").alias("claimed")).where("cents is not null"))
    by_amount = Window.partitionBy(*_DAY).orderBy("cents")
    amounts = rows.groupBy(*_DAY, "cents").agg(F.max("chat").alias("chats"), F.min("chat").alias("only_chats"))
    cut = F.coalesce(F.col("cents") - F.lag("cents").over(by_amount) >= NEAR, F.lit(True)).cast("int")
    stretches = amounts.withColumn("cut", cut).withColumn("stretch", F.sum("cut").over(by_amount))
    mixed = (stretches.groupBy(*_DAY, "stretch").agg(F.max("chats").alias("chats"), F.min("only_chats").alias("only_chats"))
             .where("chats and not only_chats").select(*_DAY, "stretch"))
    near = (rows.join(stretches.join(mixed, [*_DAY, "stretch"]).select(*_DAY, "cents", "stretch"), [*_DAY, "cents"])
            .join(link_identities(ledger).select("order_id", "group_id"), "order_id"))
    return near.groupBy(*_DAY, "stretch").applyInPandas(pair_closest, _PAIR).select(
        "chat_order_id", "invoice_order_id", *_DAY, (F.col("cents") / F.lit(100)).cast(MONEY).alias("difference"), "claimed_twice")
