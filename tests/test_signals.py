"""Signal flow checks that SQL cannot state: sketch accuracy and alert rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import signals, swaps
from tests.compare import duckdb_rows


def test_approx_traders_within_tolerance(spark, sf001):
    approx = {r.token_address: r for r in signals.approx_token_traders(spark, sf001).collect()}
    acts = swaps.swap_actions(spark, sf001)
    exact = (
        acts.groupBy("token_address")
        .agg(
            F.count_distinct(F.when(F.col("action") == "buy", F.col("user_address"))).alias("b"),
            F.count_distinct(F.when(F.col("action") == "sell", F.col("user_address"))).alias("s"),
        )
        .collect()
    )
    assert set(approx) == {r.token_address for r in exact}
    for r in exact:
        a = approx[r.token_address]
        for est, true in ((a.approx_buyers, r.b), (a.approx_sellers, r.s)):
            allowed = 0.02 * true if true >= 1000 else max(0.02 * true, 20)
            assert abs(est - true) <= allowed


def test_signal_alerts_match_sql_and_carry_messages(spark, sf001):
    got = signals.signal_alerts_job(spark, sf001)
    _, want = duckdb_rows(sf001, signals._SIGNAL_ALERTS_SQL)
    rows = got.collect()
    assert sorted((r.token_address, r.signal_type, r.confidence, r.wallet_count) for r in rows) == sorted(
        (w[0], w[1], w[2], w[3]) for w in want
    )
    mart = {r.token_address: r for r in signals.active_tokens_job(spark, sf001).collect()}
    for r in rows:
        m = mart[r.token_address]
        assert m.symbol in r.message and str(m.unique_buyers) in r.message and str(m.twitter_followers) in r.message


def test_cooldown_drops_without_replacing(spark, sf001):
    from quarry.operators.signals import emit_signals

    mart = signals.active_tokens_job(spark, sf001)
    top = [r.token_address for r in mart.orderBy(F.col("score").desc(), "token_address").limit(6).collect()]
    history = spark.createDataFrame(
        [(top[0], "2024-03-31 12:00:00"), (top[1], "2024-03-31 00:00:00")], "token_address string, detected_at string"
    ).withColumn("detected_at", F.col("detected_at").cast("timestamp"))
    out = {r.token_address for r in emit_signals(mart, history, "2024-04-01 00:00:00").collect()}
    # signalled 12 hours ago: suppressed; exactly 24 hours ago: not; rank 6 never moves up
    assert out == set(top[1:5])
