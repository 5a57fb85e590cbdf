"""FIFO matching against a queue model, and the PnL laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import pnl as ops
from quarry.plans import pnl as plans
from quarry.plans import streams
from quarry.session import materialize
from quarry.streaming import pnl as pnl_stream
from tests.fifo_model import simulate

LEG_SCHEMA = (
    "wallet_address string, leg_token string, transaction_hash string, token_address string, side string, "
    "side_rank int, qty double, unit_price double, timestamp timestamp"
)


def _check_against_model(legs_df, matches_df, positions_df=None):
    legs = [r.asDict() for r in legs_df.collect()]
    expected, expected_open = simulate(legs)
    got = {
        (r.wallet_address, r.leg_token, r.buy_hash, r.buy_token_address, r.sell_hash, r.sell_token_address): r.qty
        for r in matches_df.collect()
    }
    assert set(got) == set(expected)
    for k, q in expected.items():
        assert got[k] == pytest.approx(float(q), rel=1e-9, abs=1e-9)
    if positions_df is not None:
        got_open = {(r.wallet_address, r.leg_token): r.open_qty for r in positions_df.collect()}
        assert set(got_open) == set(expected_open)
        for k, q in expected_open.items():
            assert got_open[k] == pytest.approx(float(q), rel=1e-9, abs=1e-9)


def test_fifo_small_cases(spark):
    # Made-up legs for the test.
    t = dt.datetime(2024, 1, 1)
    h = dt.timedelta(hours=1)
    rows = [
        # oversold: the first sale has no lot at all and must not match the later buy
        ("w", "A", "s0", "A", "sell", 0, 5.0, 2.0, t),
        ("w", "A", "b1", "A", "buy", 1, 3.0, 1.0, t + h),
        ("w", "A", "b2", "A", "buy", 1, 2.0, 1.5, t + 2 * h),
        # one sale spanning two lots, splitting the second
        ("w", "A", "s1", "A", "sell", 0, 4.0, 3.0, t + 3 * h),
        # a sale larger than what is left: the excess is dropped
        ("w", "A", "s2", "A", "sell", 0, 10.0, 3.0, t + 4 * h),
        ("w", "A", "b3", "A", "buy", 1, 7.0, 1.0, t + 5 * h),
        # same time and hash: sell before buy (a self-swap)
        ("w", "B", "x", "B", "sell", 0, 1.0, 2.0, t),
        ("w", "B", "x", "B", "buy", 1, 1.0, 2.0, t),
        ("w", "B", "y", "B", "sell", 0, 0.5, 4.0, t + h),
    ]
    legs = spark.createDataFrame(rows, LEG_SCHEMA)
    matches = ops.fifo_matches(legs)
    got = {(r.leg_token, r.buy_hash, r.sell_hash): r.qty for r in matches.collect()}
    assert got == {("A", "b1", "s1"): 3.0, ("A", "b2", "s1"): 1.0, ("A", "b2", "s2"): 1.0, ("B", "x", "y"): 0.5}
    marks = spark.createDataFrame([("w", "A", 2.0)], "wallet_address string, leg_token string, mark_price double")
    pos = {r.leg_token: r for r in ops.open_positions(legs, marks).collect()}
    assert pos["A"].open_qty == 7.0 and pos["A"].open_cost == 7.0 and pos["A"].unrealized_pnl == 7.0
    assert pos["B"].open_qty == 0.5 and pos["B"].mark_price is None and pos["B"].unrealized_pnl == 0.0


def test_fifo_equals_queue_model(spark, sf001):
    trades = plans.dedupe_wallet_trades(spark, sf001)
    legs = ops.price_legs(trades)
    marks = ops.last_prices(trades)
    _check_against_model(legs, ops.fifo_matches(legs), ops.open_positions(legs, marks))


def test_fifo_laws(spark, sf001):
    legs = plans.price_legs(spark, sf001)
    matches = plans.fifo_matches(spark, sf001)
    pos = plans.open_positions(spark, sf001)
    key = ["wallet_address", "leg_token"]
    side = legs.groupBy(*key).agg(
        F.sum(F.when(F.col("side") == "buy", F.col("qty")).otherwise(0.0)).alias("bought"),
        F.sum(F.when(F.col("side") == "sell", F.col("qty")).otherwise(0.0)).alias("sold"),
    )
    m = matches.groupBy(*key).agg(F.sum("qty").alias("matched"))
    o = pos.select(*key, "open_qty")
    rows = side.join(m, key, "left").join(o, key, "left").fillna(0.0).collect()
    for r in rows:
        assert r.matched <= r.bought * (1 + 1e-9) + 1e-9
        assert r.matched <= r.sold * (1 + 1e-9) + 1e-9
        assert r.bought == pytest.approx(r.matched + r.open_qty, rel=1e-9, abs=1e-6)


def test_token_rows_sum_to_wallet_rows(spark, sf001):
    wallets = {r.wallet_address: r for r in plans.wallet_pnl(spark, sf001).collect()}
    tokens = plans.token_pnl(spark, sf001).groupBy("wallet_address").agg(
        F.sum("realized_pnl").alias("r"), F.sum("trade_count").alias("n"), F.sum("total_bought").alias("b")
    )
    for t in tokens.collect():
        w = wallets[t.wallet_address]
        assert w.trade_count == t.n
        assert w.realized_pnl == pytest.approx(t.r, rel=1e-9, abs=1e-6)
        assert w.total_bought == pytest.approx(t.b, rel=1e-9, abs=1e-6)


def test_job_matches_standalone_queries(spark, sf001):
    job = plans.wallet_pnl_job(spark, sf001)
    assert job.filter("top_trader").count() == 0
    all_rows = {
        r.wallet_address: r
        for r in job.filter((F.col("token_address") == ops.ALL_TOKENS) & (F.col("time_period") == "all")).collect()
    }
    single = {r.wallet_address: r for r in plans.wallet_pnl(spark, sf001).collect()}
    assert set(all_rows) == set(single)
    for w, r in single.items():
        assert all_rows[w].realized_pnl == pytest.approx(r.realized_pnl, rel=1e-9, abs=1e-6)
        assert all_rows[w].trade_count == r.trade_count
        assert all_rows[w].unrealized_pnl == pytest.approx(r.unrealized_pnl, rel=1e-9, abs=1e-6)
    assert plans.check_invariants(spark, sf001).count() == 0


def test_period_scope_drops_older_lots(spark):
    t = dt.datetime(2024, 3, 28)
    old = dt.datetime(2024, 1, 5)
    cols = (
        "wallet_address string, token_address string, transaction_hash string, transaction_type string, "
        "timestamp timestamp, from_address string, from_amount double, to_address string, to_amount double, "
        "base_price double, quote_price double, value_usd double, created_at timestamp"
    )
    # Made-up trades for the test.
    trades = spark.createDataFrame(
        [
            ("w", "T", "h1", "BUY", old, "Q", 10.0, "T", 5.0, 2.0, 1.0, 10.0, old),
            ("w", "T", "h2", "SELL", t, "T", 5.0, "Q", 20.0, 4.0, 1.0, 20.0, t),
            # NaN value and price: no usable price, so no legs
            ("w", "T", "h3", "SELL", t, "T", 1.0, "Q", 1.0, float("nan"), None, float("nan"), t),
        ],
        cols,
    )
    rows = plans.pnl_rows(spark, trades, "2024-04-01 00:00:00").collect()
    by = {(r.token_address, r.time_period): r for r in rows}
    assert by[(ops.ALL_TOKENS, "all")].trade_count == 1
    assert by[(ops.ALL_TOKENS, "all")].realized_pnl == pytest.approx(10.0)
    assert by[(ops.ALL_TOKENS, "week")].trade_count == 0
    assert by[(ops.ALL_TOKENS, "week")].first_transaction is None


def test_chunked_fifo_equals_queue_model(spark, sf001):
    """Legs and ends cut into many ranges: busy keys are split many ways, as at scale, and the
    matches must not change."""
    trades = plans.dedupe_wallet_trades(spark, sf001)
    legs = ops.price_legs(trades)
    _check_against_model(legs, ops.fifo_matches(legs, pieces=100))
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("w", "A", f"h{i:03d}", "A", "buy" if i % 3 else "sell", 1 if i % 3 else 0, float(1 + i % 5), 1.0, t + dt.timedelta(hours=i))
        for i in range(60)
    ]
    small = spark.createDataFrame(rows, LEG_SCHEMA)
    _check_against_model(small, ops.fifo_matches(small, pieces=40))


def test_random_legs_equal_queue_model(spark):
    """Random legs over a few positions (seeded): equal timestamps, whole and fractional
    quantities, sales larger than the open lots; split into tiny chunks."""
    import random

    rnd = random.Random(7)
    t = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1500):
        wallet = f"w{rnd.randint(0, 3)}"
        token = f"T{rnd.randint(0, 2)}"
        side = rnd.choice(["buy", "buy", "sell"])
        qty = rnd.choice([1.0, 2.5, 0.125, 10.0, rnd.randint(1, 50) / 8])
        ts = t + dt.timedelta(minutes=rnd.randint(0, 3000))
        rows.append((wallet, token, f"h{i:05d}", token, side, 0 if side == "sell" else 1, qty, 1.0, ts))
    legs = spark.createDataFrame(rows, LEG_SCHEMA)
    marks = spark.createDataFrame([], "wallet_address string, leg_token string, mark_price double")
    axis = ops.lot_axis(legs, pieces=60)
    _check_against_model(
        legs, ops.fifo_matches(legs, pieces=60, axis=axis), ops.open_positions(legs, marks, axis=axis)
    )


def test_legs_are_shuffled_once(spark, sf001):
    legs = materialize(ops.price_legs(plans.dedupe_wallet_trades(spark, sf001)))
    plan = ops.position_sums(legs, "2024-04-01 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SortMergeJoin" not in plan


def test_busy_positions_give_the_same_sums(spark, sf001, monkeypatch):
    legs = materialize(ops.price_legs(plans.dedupe_wallet_trades(spark, sf001)))

    def sums():
        rows = ops.position_sums(legs, "2024-04-01 00:00:00").collect()
        return {(r.time_period, r.wallet_address, r.leg_token): [x or 0 for x in r[3:]] for r in rows}

    whole = sums()
    monkeypatch.setattr(ops, "BUSY_LEGS", 5)
    assert len(ops.lot_segments(legs)) == 2
    cut = sums()
    assert set(cut) == set(whole)
    assert all(cut[k] == pytest.approx(whole[k], rel=1e-9, abs=1e-9) for k in whole)


def test_wallet_results_shuffle_trades_once(spark, sf001):
    plan = plans.wallet_pnl(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # By wallet: copies, legs, lot matching and the sums need no other.
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_job_shuffles_trades_once_and_writes_nothing(spark, sf001, monkeypatch):
    def refuse(df):
        raise AssertionError("written")

    monkeypatch.setattr(ops, "materialize", refuse)
    monkeypatch.setattr(plans, "materialize", refuse)
    for query in (plans.wallet_pnl_job, plans.token_pnl, plans.fifo_matches):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Join" not in plan


def test_first_stream_batch_is_written_only_to_the_logs(spark, sf0001, monkeypatch):
    def refuse(df):
        raise AssertionError("written")

    for module in (ops, plans, pnl_stream):
        monkeypatch.setattr(module, "materialize", refuse)
    assert streams.stream_wallet_pnl(spark, sf0001).count() == plans.wallet_pnl_job(spark, sf0001).count() > 0


def test_busy_wallets_give_the_same_rows(spark, sf001, monkeypatch):
    def rows():
        return {(r.wallet_address, r.token_address, r.time_period): r for r in plans.wallet_pnl_job(spark, sf001).collect()}

    whole = rows()
    counts = plans.dedupe_wallet_trades(spark, sf001).groupBy("wallet_address").count()
    # About half of the wallets are busy then.
    monkeypatch.setattr(ops, "BUSY_LEGS", int(counts.agg(F.median("count")).first()[0]))
    cut = rows()
    assert set(cut) == set(whole)
    for key, row in whole.items():
        assert cut[key].trade_count == row.trade_count and cut[key].last_transaction == row.last_transaction
        assert cut[key].total_pnl == pytest.approx(row.total_pnl, rel=1e-9, abs=1e-6)


def test_position_results_of_busy_positions_and_tracked_tokens(spark, monkeypatch):
    cols = (
        "wallet_address string, token_address string, transaction_hash string, timestamp timestamp, from_address string, "
        "from_amount double, to_address string, to_amount double, base_price double, quote_price double, value_usd double"
    )
    t, h = dt.datetime(2024, 3, 1), dt.timedelta(hours=1)
    # Made-up trades for the test: many of one token, one that only tracks V, one without a price.
    rows = [
        ("w", "T", f"h{i:02d}", t + i * h, *(("Q", 4.0, "T", 2.0) if i % 3 else ("T", 3.0, "Q", 7.0)), 1.0 + i, None, 6.0)
        for i in range(40)
    ]
    rows += [("w", "V", "x", t + 50 * h, "T", 1.0, "Q", 2.0, None, 9.0, 5.0), ("w", "U", "y", t + 60 * h, "U", 1.0, "Q", 1.0, None, None, None)]
    trades = materialize(spark.createDataFrame(rows, cols))

    def results():
        found = ops.position_results(ops.trade_sides(trades), "2024-04-01 00:00:00").collect()
        return {(r.time_period, r.leg_token): r.asDict() for r in found}

    whole = results()
    assert whole["all", "T"]["mark_price"] == 9.0 and whole["all", "T"]["_last"] == t + 50 * h
    assert whole["all", "Q"]["mark_price"] == 9.0 and whole["all", "Q"]["_last"] == t + 60 * h
    assert not whole["all", "V"]["traded"] and whole["all", "V"]["mark_price"] is None
    assert not whole["all", "U"]["traded"] and ("week", "T") not in whole
    monkeypatch.setattr(ops, "BUSY_LEGS", 5)
    cut = results()
    assert set(cut) == set(whole)
    for key, row in whole.items():
        for name, value in row.items():
            assert (cut[key][name] or 0) == (pytest.approx(value, rel=1e-9) if isinstance(value, float) else value or 0), (key, name)


def test_quantities_of_any_size_match(spark):
    t, h = dt.datetime(2024, 1, 1), dt.timedelta(hours=1)
    rows = []
    for token, qty in (("huge", 1e23), ("tiny", 4e-13), ("least", 5e-324), ("most", 1.7e308)):
        rows += [("w", token, "b", token, "buy", 1, qty, 1.0, t), ("w", token, "s", token, "sell", 0, qty, 2.0, t + h)]
    # One very large lot, then many small sales and lots: the position is cut by its number of legs.
    rows.append(("w", "A", "lot", "A", "buy", 1, 1e12, 1.0, t))
    rows += [("w", "A", f"s{i:04d}", "A", "buy" if i % 2 else "sell", i % 2, 1.0 + i % 3, 1.0, t + i * h) for i in range(1, 1000)]
    legs = spark.createDataFrame(rows, LEG_SCHEMA)
    axis = materialize(ops.lot_axis(legs, pieces=20))
    matches = ops.fifo_matches(legs, axis=axis, pieces=20)
    assert {r.leg_token: r.qty for r in matches.filter("buy_hash = 'b'").collect()} == {"huge": 1e23, "tiny": 4e-13, "least": 5e-324, "most": 1.7e308}
    marks = spark.createDataFrame([], "wallet_address string, leg_token string, mark_price double")
    own = F.col("leg_token") == "A"
    _check_against_model(legs.filter(own), matches.filter(own), ops.open_positions(legs, marks, axis=axis).filter(own))


def test_price_bars_hold_their_average(spark, sf001):
    bars = plans.token_price_bars(spark, sf001)
    average = F.col("volume_usd") / F.col("volume")
    slack = 1e-9 * average
    outside = (average < F.col("low") - slack) | (average > F.col("high") + slack) | ~F.col("open").between(F.col("low"), F.col("high"))
    assert bars.count() > 0 and bars.filter(outside).count() == 0
