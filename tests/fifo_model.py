"""A plain first-in-first-out queue: the simple model the window form must equal."""

from __future__ import annotations

from collections import defaultdict, deque
from decimal import Decimal


def simulate(legs):
    """``legs``: dicts with wallet_address, leg_token, transaction_hash, token_address,
    side, qty, unit_price, timestamp. Returns {(wallet, token, buy_hash, buy_tok,
    sell_hash, sell_tok): qty} and {(wallet, token): open_qty}."""
    by_key = defaultdict(list)
    for leg in legs:
        by_key[(leg["wallet_address"], leg["leg_token"])].append(leg)
    matches: dict = defaultdict(Decimal)
    open_qty: dict = {}
    for key, rows in by_key.items():
        rows.sort(key=lambda r: (r["timestamp"], r["transaction_hash"], r["side"] == "buy", r["token_address"]))
        lots: deque = deque()
        for r in rows:
            q = Decimal(repr(r["qty"]))
            if r["side"] == "buy":
                lots.append([r, q])
                continue
            while q > 0 and lots:
                lot = lots[0]
                take = min(q, lot[1])
                matches[(*key, lot[0]["transaction_hash"], lot[0]["token_address"], r["transaction_hash"], r["token_address"])] += take
                lot[1] -= take
                q -= take
                if lot[1] == 0:
                    lots.popleft()
        rest = sum((lot[1] for lot in lots), Decimal(0))
        if rest > 0:
            open_qty[key] = rest
    return dict(matches), open_qty
