"""Trader analytics: deduplicated wallet trades -> FIFO lot matches -> per-wallet and
per-token PnL for four periods -> ranked traders, watchlist and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import instant
from quarry.operators import pnl as ops
from quarry.operators.ranking import rank_traders as rank_op
from quarry.plans.common import AS_OF, load
from quarry.session import materialize

RAW_COLUMNS = [*ops.TRADE_COLUMNS, "processed_at"]


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedupe_trades(load(spark, root, "wallet_trades", RAW_COLUMNS))


def _stored_trades(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated trades for reports that read them several times: written once."""
    return materialize(_trades(spark, root).drop("transaction_type", "created_at"))


def dedupe_wallet_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade rows unique by wallet, tracked token and hash; the first stored row wins."""
    return _trades(spark, root)


def trade_scope(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Trades in scope per period (all tokens), as (period, wallet, token, hash, time)."""
    return ops.with_periods(_trades(spark, root), as_of).select(
        "time_period", "wallet_address", "token_address", "transaction_hash", "timestamp"
    )


def price_legs(spark: SparkSession, root: str) -> DataFrame:
    """Priced sell and buy legs of every deduplicated trade."""
    return ops.price_legs(_trades(spark, root)).select(
        "wallet_address", "leg_token", "transaction_hash", "token_address", "side", "qty", "unit_price", "timestamp"
    )


def fifo_matches(spark: SparkSession, root: str) -> DataFrame:
    """First-in-first-out lot matches of every wallet and token."""
    return ops.by_wallets(
        load(spark, root, "wallet_trades", RAW_COLUMNS),
        lambda trades, whole: ops.fifo_matches(ops.price_legs(trades), whole=whole),
        copies=True,
    )


def last_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mark price per wallet and token."""
    return ops.last_prices(_trades(spark, root))


def open_positions(spark: SparkSession, root: str) -> DataFrame:
    """Lots still open after FIFO matching, valued at the mark price."""
    trades = _stored_trades(spark, root)
    return ops.open_positions(ops.price_legs(trades), ops.last_prices(trades))


def _all_period(spark: SparkSession, root: str) -> DataFrame:
    """The results of every wallet and token over all its deduplicated trades."""
    return ops.by_wallets(
        load(spark, root, "wallet_trades", RAW_COLUMNS),
        lambda trades, whole: ops.position_results(ops.trade_sides(trades), whole=whole),
        copies=True,
    )


def wallet_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Per-wallet PnL over all its trades (period all, all tokens)."""
    return ops.pnl_metrics(ops.wallet_results(_all_period(spark, root)), ["wallet_address"])


def token_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Per-wallet, per-token PnL (period all)."""
    traded = _all_period(spark, root).filter("traded")
    return ops.pnl_metrics(traded, ["wallet_address", "leg_token"]).drop("avg_transaction_amount_usd")


JOB_COLUMNS = [
    "wallet_address",
    "token_address",
    "time_period",
    "realized_pnl",
    "unrealized_pnl",
    "total_pnl",
    "win_rate",
    "roi",
    "avg_holding_time",
    "total_bought",
    "total_sold",
    "trade_count",
    "avg_transaction_amount_usd",
    "trade_frequency_daily",
    "first_transaction",
    "last_transaction",
    "top_trader",
]


def pnl_rows(spark: SparkSession, trades: DataFrame, as_of: str = AS_OF, copies: bool = False) -> DataFrame:
    """PnL rows of trades: an ``ALL_TOKENS`` row per wallet and period, and a row per wallet and
    token for period ``all``.

    ``trades`` are read more than once, so they should be a table; with ``copies`` they are not
    deduplicated yet. Lot matching runs once for all periods, and each of its results counts for its
    wallet and for its token, so that both kinds of rows come from one pass."""
    keys = ["time_period", "token_address"]
    own = F.when((F.col("time_period") == "all") & F.col("traded"), F.col("leg_token"))

    def rows(part: DataFrame, whole: bool) -> DataFrame:
        positions = ops.position_results(ops.trade_sides(part), as_of, whole)
        counted = positions.withColumn("token_address", F.explode(F.array_compact(F.array(F.lit(ops.ALL_TOKENS), own))))
        return ops.pnl_metrics(ops.wallet_results(counted, keys), [*keys, "wallet_address"])

    return ops.by_wallets(trades, rows, copies).withColumn("top_trader", F.lit(False)).select(*JOB_COLUMNS)


def wallet_pnl_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The whole PnL job over every wallet's deduplicated trades."""
    return pnl_rows(spark, load(spark, root, "wallet_trades", RAW_COLUMNS), as_of, copies=True)


def trader_holdings(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Tokens that the ranked traders still hold: how many of them hold each, the best rank
    among these, and their summed quantity, cost and unrealized result."""
    positions = materialize(_all_period(spark, root))
    wallets = ops.pnl_metrics(ops.wallet_results(positions), ["wallet_address"])
    ranked = rank_op(_all_rows(wallets), as_of, limit=100)
    held = positions.filter(F.col("open_qty").isNotNull()).join(F.broadcast(ranked.select("wallet_address", "rank")), "wallet_address")
    return held.groupBy("leg_token").agg(
        F.count("*").alias("traders"),
        F.min("rank").alias("best_rank"),
        *[F.sum(c).alias(c) for c in ("open_qty", "open_cost", "unrealized_pnl")],
    )


def token_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly open, high, low and close price and volume per token, from its tracked trades.

    First and last prices are aggregates like the others, so a busy token's hour is reduced
    before the shuffle and never sorted."""
    token = F.col("token_address")
    sold, bought = token == F.col("from_address"), token == F.col("to_address")
    amount = ops.usable(F.when(sold & ~bought, F.col("from_amount")).when(bought & ~sold, F.col("to_amount")))
    value = ops.usable(F.col("value_usd"))
    trades = _trades(spark, root).withColumns({"_amount": amount, "_value": value})
    trades = trades.filter((F.col("_amount") > 0) & (F.col("_value") > 0)).withColumn("_price", F.col("_value") / F.col("_amount"))
    order = F.struct("timestamp", "transaction_hash", "wallet_address")
    return trades.groupBy("token_address", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.min_by("_price", order).alias("open"),
        F.max("_price").alias("high"),
        F.min("_price").alias("low"),
        F.max_by("_price", order).alias("close"),
        F.sum("_amount").alias("volume"),
        F.sum("_value").alias("volume_usd"),
        F.count("*").alias("trades"),
    )


def daily_wallet_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet, UTC day and token: quantity and USD value bought and sold, and the net
    USD flow, from the priced legs of the deduplicated trades. Shows which tokens a
    wallet is accumulating or unloading day by day, before any lot matching."""
    legs = ops.price_legs(_trades(spark, root))
    usd = F.col("qty") * F.col("unit_price")
    buy = F.col("side") == "buy"
    return (
        legs.groupBy("wallet_address", F.to_date("timestamp").alias("day"), "leg_token")
        .agg(
            F.sum(F.when(buy, F.col("qty")).otherwise(0.0)).alias("bought_qty"),
            F.sum(F.when(~buy, F.col("qty")).otherwise(0.0)).alias("sold_qty"),
            F.sum(F.when(buy, usd).otherwise(0.0)).alias("bought_usd"),
            F.sum(F.when(~buy, usd).otherwise(0.0)).alias("sold_usd"),
            F.count("*").alias("legs"),
        )
        .withColumn("net_usd", F.col("bought_usd") - F.col("sold_usd"))
    )


def pending_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Wallets with unprocessed trades, most first."""
    trades = load(spark, root, "wallet_trades", ["wallet_address", "processed_for_pnl"])
    return ops.pending_wallets(trades)


def diagnose_trades(spark: SparkSession, root: str) -> DataFrame:
    """Per-wallet diagnostics of the stored trade rows."""
    return ops.diagnose_trades(load(spark, root, "wallet_trades"))


def _all_token_rows(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """The job's ``ALL_TOKENS`` rows of period ``all``: the whole-history wallet metrics,
    computed without the other periods and the per-token rows the ranking never reads."""
    return _all_rows(wallet_pnl(spark, root))


def _all_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"token_address": F.lit(ops.ALL_TOKENS), "time_period": F.lit("all")})


def rank_traders(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Ranked, tagged top traders under the default thresholds."""
    return rank_op(_all_token_rows(spark, root, as_of), as_of)


def top_traders_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The ranking table's new slice for period ``all``: the top 100 traders."""
    return rank_op(_all_token_rows(spark, root, as_of), as_of, limit=100)


def trader_watchlist(spark: SparkSession, root: str, as_of: str = AS_OF, limit: int = 1000) -> DataFrame:
    """Profitable, active wallets of the last 30 days to subscribe to live swaps.

    The win-rate threshold compares a 0-100 rate with 0.5, as the subscription rule has
    always done; it is kept as a default."""
    now = instant(as_of)
    rows = wallet_pnl_job(spark, root, as_of).withColumn("created_at", now)
    since = F.date_sub(F.to_date(now), 30).cast("timestamp")
    kept = rows.filter(
        (F.col("created_at") >= since)
        & (F.col("total_pnl") > 0)
        & (F.col("trade_frequency_daily") > 0.25)
        & (F.col("trade_frequency_daily") < 10)
        & (F.col("win_rate") > 0.5)
    )
    newest = kept.groupBy("wallet_address").agg(F.max("created_at").alias("_at"))
    return newest.orderBy(F.col("_at").desc(), F.col("wallet_address")).limit(limit).select("wallet_address")


def pnl_export(spark: SparkSession, root: str, as_of: str = AS_OF, limit: int = 1000) -> DataFrame:
    """The newest PnL rows with a usable realized PnL, for a spreadsheet."""
    rows = wallet_pnl_job(spark, root, as_of).withColumn("processed_at", instant(as_of))
    usable = rows.filter(F.col("realized_pnl").isNotNull() & ~F.isnan("realized_pnl"))
    return (
        usable.orderBy(F.col("processed_at").desc(), "wallet_address", "token_address", "time_period")
        .limit(limit)
        .select("wallet_address", "token_address", "time_period", "realized_pnl", "total_pnl")
    )


def check_invariants(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """PnL rows whose total is not realized plus unrealized within 0.01."""
    from quarry.operators.ranking import pnl_invariant_violations

    return pnl_invariant_violations(wallet_pnl_job(spark, root, as_of))


# DuckDB statements stating what the queries above return, over views named as the tables.

DEDUPE_WALLET_TRADES_SQL = """
SELECT wallet_address, token_address, transaction_hash, transaction_type, "timestamp", from_address, from_amount,
    to_address, to_amount, base_price, quote_price, value_usd, created_at
FROM wallet_trades
QUALIFY row_number() OVER (
    PARTITION BY wallet_address, token_address, transaction_hash
    ORDER BY created_at ASC NULLS LAST, processed_at ASC NULLS LAST) = 1
"""

TRADE_SCOPE_SQL = f"""
WITH t AS ({DEDUPE_WALLET_TRADES_SQL})
SELECT 'all' AS time_period, wallet_address, token_address, transaction_hash, "timestamp" FROM t
UNION ALL
SELECT 'week', wallet_address, token_address, transaction_hash, "timestamp" FROM t
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-25 00:00:00+00'
UNION ALL
SELECT 'month', wallet_address, token_address, transaction_hash, "timestamp" FROM t
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-02 00:00:00+00'
UNION ALL
SELECT 'quarter', wallet_address, token_address, transaction_hash, "timestamp" FROM t
WHERE "timestamp" >= TIMESTAMPTZ '2024-01-02 00:00:00+00'
"""

_PRESENT_SQL = f"""
SELECT wallet_address, token_address, transaction_hash, "timestamp", from_address, to_address,
    CASE WHEN NOT isnan(from_amount) THEN from_amount END AS from_q,
    CASE WHEN NOT isnan(to_amount) THEN to_amount END AS to_q,
    CASE WHEN NOT isnan(value_usd) THEN value_usd END AS v,
    coalesce(CASE WHEN NOT isnan(base_price) AND base_price <> 0 THEN base_price END,
             CASE WHEN NOT isnan(quote_price) AND quote_price <> 0 THEN quote_price END) AS fallback
FROM ({DEDUPE_WALLET_TRADES_SQL})
"""

PRICE_LEGS_SQL = f"""
WITH p AS ({_PRESENT_SQL})
SELECT wallet_address, from_address AS leg_token, transaction_hash, token_address, 'sell' AS side, from_q AS qty,
    CASE WHEN v > 0 THEN v / from_q ELSE fallback END AS unit_price, "timestamp"
FROM p WHERE (v > 0 OR fallback IS NOT NULL) AND from_q > 0 AND from_address IS NOT NULL
UNION ALL
SELECT wallet_address, to_address, transaction_hash, token_address, 'buy', to_q,
    CASE WHEN v > 0 THEN v / to_q ELSE fallback END, "timestamp"
FROM p WHERE (v > 0 OR fallback IS NOT NULL) AND to_q > 0 AND to_address IS NOT NULL
"""

LAST_PRICES_SQL = f"""
WITH priced AS (
    SELECT wallet_address, token_address, transaction_hash, "timestamp", from_address, to_address,
        coalesce(CASE WHEN NOT isnan(base_price) AND base_price <> 0 THEN base_price END,
                 CASE WHEN NOT isnan(quote_price) AND quote_price <> 0 THEN quote_price END) AS price
    FROM ({DEDUPE_WALLET_TRADES_SQL})
), sides AS (
    SELECT wallet_address, from_address AS leg_token, price, "timestamp", transaction_hash, token_address
    FROM priced WHERE price IS NOT NULL AND from_address IS NOT NULL
    UNION ALL
    SELECT wallet_address, to_address, price, "timestamp", transaction_hash, token_address
    FROM priced WHERE price IS NOT NULL AND to_address IS NOT NULL
)
SELECT wallet_address, leg_token, price AS mark_price, "timestamp"
FROM sides
QUALIFY row_number() OVER (
    PARTITION BY wallet_address, leg_token ORDER BY "timestamp" DESC, transaction_hash DESC, token_address DESC) = 1
"""

PENDING_WALLETS_SQL = """
WITH c AS (
    SELECT wallet_address, count_if(processed_for_pnl IS NOT TRUE) AS pending_trades, count(*) AS total_trades
    FROM wallet_trades GROUP BY wallet_address
), top AS (
    SELECT * FROM c WHERE pending_trades > 0 ORDER BY pending_trades DESC, wallet_address LIMIT 10000
)
SELECT * FROM top WHERE total_trades >= 2
"""

DIAGNOSE_TRADES_SQL = """
WITH t AS (SELECT *, CASE WHEN NOT isnan(value_usd) THEN value_usd END AS v FROM wallet_trades),
s AS (
    SELECT wallet_address,
        count(*) AS n,
        count_if(transaction_type = 'BUY') AS buy_count,
        count_if(transaction_type = 'SELL') AS sell_count,
        count_if(transaction_type = 'UNKNOWN') AS unknown_count,
        count(DISTINCT from_address) AS distinct_from_tokens,
        count(DISTINCT to_address) AS distinct_to_tokens,
        count_if(from_amount > 0 AND to_amount > 0) AS two_sided,
        count_if(from_amount > 0 AND to_amount > 0 AND (v IS NULL OR v = 0)) AS two_sided_no_value,
        min("timestamp") AS min_time,
        max("timestamp") AS max_time,
        avg(v) AS value_mean,
        min(v) AS value_min,
        max(v) AS value_max,
        count_if(v IS NULL) AS missing_value,
        count_if(from_amount = 0) + count_if(to_amount = 0) AS zero_amounts,
        list(transaction_hash ORDER BY "timestamp", transaction_hash)[1:5] AS first_hashes
    FROM t GROUP BY wallet_address
)
SELECT wallet_address, n, buy_count, sell_count, unknown_count, distinct_from_tokens, distinct_to_tokens, two_sided,
    two_sided_no_value, min_time, max_time, value_mean, value_min, value_max, missing_value, zero_amounts,
    list_filter([CASE WHEN missing_value > 0 THEN 'missing_value_usd' END,
                 CASE WHEN zero_amounts > 0 THEN 'zero_amounts' END], lambda x: x IS NOT NULL) AS issues,
    first_hashes
FROM s
"""


def _pnl_sql(periods: bool) -> dict[str, str]:
    """Common table expressions of the PnL chain in DuckDB, keyed by period or not.

    A single-level form of the matching: running sums and the sweep over each whole
    position, which the chunked Spark plan must agree with."""
    p = "time_period, " if periods else ""
    key = f"{p}wallet_address, leg_token"
    if periods:
        tagged = f"""
        SELECT 'all' AS time_period, * FROM ({DEDUPE_WALLET_TRADES_SQL})
        UNION ALL SELECT 'week', * FROM ({DEDUPE_WALLET_TRADES_SQL}) WHERE "timestamp" >= TIMESTAMPTZ '2024-03-25 00:00:00+00'
        UNION ALL SELECT 'month', * FROM ({DEDUPE_WALLET_TRADES_SQL}) WHERE "timestamp" >= TIMESTAMPTZ '2024-03-02 00:00:00+00'
        UNION ALL SELECT 'quarter', * FROM ({DEDUPE_WALLET_TRADES_SQL}) WHERE "timestamp" >= TIMESTAMPTZ '2024-01-02 00:00:00+00'
        """
    else:
        tagged = DEDUPE_WALLET_TRADES_SQL
    order = '"timestamp", transaction_hash, side_rank, token_address'
    lot = "{'hash': transaction_hash, 'token': token_address, 'price': unit_price, 'ts': \"timestamp\"}"
    ctes = {
        "tagged": tagged,
        "present": f"""
        SELECT *, CASE WHEN NOT isnan(from_amount) THEN from_amount END AS from_q,
            CASE WHEN NOT isnan(to_amount) THEN to_amount END AS to_q,
            CASE WHEN NOT isnan(value_usd) THEN value_usd END AS v,
            coalesce(CASE WHEN NOT isnan(base_price) AND base_price <> 0 THEN base_price END,
                     CASE WHEN NOT isnan(quote_price) AND quote_price <> 0 THEN quote_price END) AS fallback
        FROM tagged""",
        "legs": f"""
        SELECT {p}wallet_address, from_address AS leg_token, transaction_hash, token_address, 'sell' AS side, 0 AS side_rank,
            from_q AS qty, CASE WHEN v > 0 THEN v / from_q ELSE fallback END AS unit_price, "timestamp"
        FROM present WHERE (v > 0 OR fallback IS NOT NULL) AND from_q > 0 AND from_address IS NOT NULL
        UNION ALL
        SELECT {p}wallet_address, to_address, transaction_hash, token_address, 'buy', 1, to_q,
            CASE WHEN v > 0 THEN v / to_q ELSE fallback END, "timestamp"
        FROM present WHERE (v > 0 OR fallback IS NOT NULL) AND to_q > 0 AND to_address IS NOT NULL""",
        "a1": f"""
        SELECT *, CAST(CAST(qty AS VARCHAR) AS DECIMAL(34, 12)) AS q FROM legs""",
        "a2": f"""
        SELECT *, sum(CASE WHEN side = 'buy' THEN q ELSE 0 END) OVER w AS b_end,
            sum(CASE WHEN side = 'buy' THEN -q ELSE q END) OVER w AS net
        FROM a1 WINDOW w AS (PARTITION BY {key} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
        "a3": f"""
        SELECT *, greatest(0, max(net) OVER w) AS d, greatest(0, coalesce(max(net) OVER wp, 0)) AS d_prev
        FROM a2
        WINDOW w AS (PARTITION BY {key} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               wp AS (PARTITION BY {key} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
        "axis": f"""
        SELECT *, b_end + net - d AS e_end, CASE WHEN side = 'sell' THEN b_end + net - q - d_prev END AS e_prev,
            max(b_end + net - d) OVER (PARTITION BY {key}) AS e_final
        FROM a3""",
        "ends": f"""
        SELECT {key}, CASE WHEN side = 'buy' THEN b_end ELSE e_end END AS pos,
            CASE WHEN side = 'buy' THEN {lot} END AS buy, CASE WHEN side = 'sell' THEN {lot} END AS sale
        FROM axis WHERE side = 'buy' OR e_end > e_prev""",
        "segs": f"""
        SELECT {key}, pos - coalesce(lead(pos) OVER dn, 0) AS seg,
            last_value(buy IGNORE NULLS) OVER sw AS b, last_value(sale IGNORE NULLS) OVER sw AS s
        FROM ends
        WINDOW dn AS (PARTITION BY {key} ORDER BY pos DESC),
               sw AS (PARTITION BY {key} ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
        "matches": f"""
        SELECT {key}, b.hash AS buy_hash, b.token AS buy_token_address, s.hash AS sell_hash, s.token AS sell_token_address,
            CAST(seg AS DOUBLE) AS qty, b.price AS buy_price, s.price AS sell_price,
            CAST(seg AS DOUBLE) * b.price AS cost, CAST(seg AS DOUBLE) * s.price AS proceeds,
            CAST(seg AS DOUBLE) * s.price - CAST(seg AS DOUBLE) * b.price AS pnl,
            (epoch_us(s.ts) - epoch_us(b.ts)) / 3600000000.0 AS holding_hours
        FROM segs WHERE seg > 0 AND s IS NOT NULL AND b IS NOT NULL""",
        "marks": f"""
        WITH priced AS (
            SELECT {p}wallet_address, token_address, transaction_hash, "timestamp", from_address, to_address,
                coalesce(CASE WHEN NOT isnan(base_price) AND base_price <> 0 THEN base_price END,
                         CASE WHEN NOT isnan(quote_price) AND quote_price <> 0 THEN quote_price END) AS price
            FROM tagged
        ), sides AS (
            SELECT {p}wallet_address, from_address AS leg_token, price, "timestamp", transaction_hash, token_address
            FROM priced WHERE price IS NOT NULL AND from_address IS NOT NULL
            UNION ALL
            SELECT {p}wallet_address, to_address, price, "timestamp", transaction_hash, token_address
            FROM priced WHERE price IS NOT NULL AND to_address IS NOT NULL
        )
        SELECT {key}, price AS mark_price FROM sides
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY "timestamp" DESC, transaction_hash DESC, token_address DESC) = 1""",
        "held": f"""
        SELECT {key}, CAST(sum(open_q) AS DOUBLE) AS open_qty, sum(CAST(open_q AS DOUBLE) * unit_price) AS open_cost
        FROM (SELECT {key}, greatest(0, b_end - greatest(b_end - q, e_final)) AS open_q, unit_price FROM axis WHERE side = 'buy')
        WHERE open_q > 0 GROUP BY {key}""",
        "positions": f"""
        SELECT h.*, m.mark_price,
            CASE WHEN m.mark_price IS NOT NULL THEN h.open_qty * m.mark_price - h.open_cost ELSE 0.0 END AS unrealized_pnl
        FROM held h LEFT JOIN marks m USING ({key})""",
        "partials": f"""
        SELECT {key}, m.trade_count, m.total_bought, m.total_sold, m.realized_pnl, m.wins, m.holding_sum, u.unrealized_pnl
        FROM (SELECT {key}, count(*) AS trade_count, sum(cost) AS total_bought, sum(proceeds) AS total_sold,
                     sum(pnl) AS realized_pnl, count_if(pnl > 0) AS wins, sum(holding_hours) AS holding_sum
              FROM matches GROUP BY {key}) m
        FULL OUTER JOIN (SELECT {key}, sum(unrealized_pnl) AS unrealized_pnl FROM positions GROUP BY {key}) u USING ({key})""",
        "wallet_span": f"""
        SELECT {p}wallet_address, min("timestamp") AS first_t, max("timestamp") AS last_t FROM tagged GROUP BY {p}wallet_address""",
        "token_span": f"""
        WITH touched AS (
            SELECT {p}wallet_address, token_address AS leg_token, "timestamp" FROM tagged
            UNION ALL SELECT {p}wallet_address, from_address, "timestamp" FROM tagged
            UNION ALL SELECT {p}wallet_address, to_address, "timestamp" FROM tagged
        ), spans AS (
            SELECT {key}, min("timestamp") AS first_t, max("timestamp") AS last_t FROM touched GROUP BY {key}
        )
        SELECT k.*, s.first_t, s.last_t FROM (SELECT DISTINCT {key} FROM legs) k LEFT JOIN spans s USING ({key})""",
    }
    return ctes


def _metrics_sql(span: str, group: str) -> str:
    return f"""
    SELECT {group},
        coalesce(r.realized_pnl, 0.0) AS realized_pnl,
        coalesce(r.unrealized_pnl, 0.0) AS unrealized_pnl,
        coalesce(r.realized_pnl, 0.0) + coalesce(r.unrealized_pnl, 0.0) AS total_pnl,
        CASE WHEN coalesce(r.trade_count, 0) > 0 THEN 100.0 * r.wins / r.trade_count ELSE 0.0 END AS win_rate,
        CASE WHEN coalesce(r.total_bought, 0.0) <> 0 THEN 100.0 * (coalesce(r.total_sold, 0.0) - r.total_bought) / r.total_bought
             ELSE 0.0 END AS roi,
        CASE WHEN coalesce(r.trade_count, 0) > 0 THEN r.holding_sum / r.trade_count ELSE 0.0 END AS avg_holding_time,
        coalesce(r.total_bought, 0.0) AS total_bought,
        coalesce(r.total_sold, 0.0) AS total_sold,
        CAST(coalesce(r.trade_count, 0) AS BIGINT) AS trade_count,
        CASE WHEN coalesce(r.trade_count, 0) > 0
             THEN (coalesce(r.total_bought, 0.0) + coalesce(r.total_sold, 0.0)) / (2.0 * r.trade_count) ELSE 0.0 END
             AS avg_transaction_amount_usd,
        CASE WHEN coalesce(r.trade_count, 0) > 0
             THEN r.trade_count / greatest(1, floor((epoch_us(sp.last_t) - epoch_us(sp.first_t)) / 86400000000.0)) ELSE 0.0 END
             AS trade_frequency_daily,
        CASE WHEN coalesce(r.trade_count, 0) > 0 THEN sp.first_t END AS first_transaction,
        CASE WHEN coalesce(r.trade_count, 0) > 0 THEN sp.last_t END AS last_transaction
    FROM {span} sp
    LEFT JOIN (
        SELECT {group}, sum(trade_count) AS trade_count, sum(total_bought) AS total_bought, sum(total_sold) AS total_sold,
            sum(realized_pnl) AS realized_pnl, sum(wins) AS wins, sum(holding_sum) AS holding_sum,
            sum(unrealized_pnl) AS unrealized_pnl
        FROM partials GROUP BY {group}
    ) r USING ({group})
    """


def _with(ctes: dict[str, str], body: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items()) + "\n" + body


_ALL = _pnl_sql(periods=False)
_PERIODS = _pnl_sql(periods=True)

FIFO_MATCHES_SQL = _with(_ALL, "SELECT * FROM matches")

OPEN_POSITIONS_SQL = _with(
    _ALL, "SELECT wallet_address, leg_token, open_qty, open_cost, mark_price, unrealized_pnl FROM positions"
)

WALLET_PNL_SQL = _with(_ALL, _metrics_sql("wallet_span", "wallet_address"))

TOKEN_PNL_SQL = _with(
    _ALL,
    f"""
    SELECT wallet_address, leg_token, realized_pnl, unrealized_pnl, total_pnl, win_rate, roi, avg_holding_time,
        total_bought, total_sold, trade_count, trade_frequency_daily, first_transaction, last_transaction
    FROM ({_metrics_sql("token_span", "wallet_address, leg_token")})
    """,
)

_JOB_ROWS = f"""
    SELECT wallet_address, 'ALL_TOKENS' AS token_address, time_period, * EXCLUDE (wallet_address, time_period)
    FROM ({_metrics_sql("wallet_span", "time_period, wallet_address")})
    UNION ALL
    SELECT wallet_address, leg_token, time_period, * EXCLUDE (wallet_address, leg_token, time_period)
    FROM ({_metrics_sql("(SELECT * FROM token_span WHERE time_period = 'all')", "time_period, wallet_address, leg_token")})
"""

WALLET_PNL_JOB_SQL = _with(_PERIODS, f"SELECT *, false AS top_trader FROM ({_JOB_ROWS})")

_RANKED = f"""
    SELECT CAST(row_number() OVER (ORDER BY realized_pnl DESC, wallet_address) AS INTEGER) AS rank, wallet_address, time_period,
        realized_pnl, win_rate, roi, trade_count, trade_frequency_daily, avg_holding_time,
        list_filter([CASE WHEN roi > 100 THEN 'high_roi' END, CASE WHEN win_rate > 75 THEN 'high_win_rate' END,
                     CASE WHEN trade_count > 200 THEN 'experienced' END, CASE WHEN trade_frequency_daily > 10 THEN 'active_trader' END,
                     CASE WHEN avg_holding_time > 0 AND avg_holding_time < 24 THEN 'short_term'
                          WHEN avg_holding_time > 168 THEN 'long_term' END], lambda x: x IS NOT NULL) AS tags
    FROM (
        SELECT * FROM ({_JOB_ROWS})
        WHERE token_address = 'ALL_TOKENS' AND time_period = 'all' AND win_rate >= 50 AND realized_pnl > 0.01 AND roi > 0
          AND trade_count >= 50 AND last_transaction >= TIMESTAMPTZ '2024-03-25 00:00:00+00'
          AND trade_frequency_daily BETWEEN 1 AND 100
        ORDER BY realized_pnl DESC, wallet_address LIMIT 100
    )
"""

RANK_TRADERS_SQL = _with(_PERIODS, _RANKED)

TOP_TRADERS_JOB_SQL = RANK_TRADERS_SQL

TRADER_WATCHLIST_SQL = _with(
    _PERIODS,
    f"""
    SELECT wallet_address FROM (
        SELECT DISTINCT wallet_address FROM ({_JOB_ROWS})
        WHERE total_pnl > 0 AND trade_frequency_daily > 0.25 AND trade_frequency_daily < 10 AND win_rate > 0.5
    )
    ORDER BY wallet_address LIMIT 1000
    """,
)

PNL_EXPORT_SQL = _with(
    _PERIODS,
    f"""
    SELECT wallet_address, token_address, time_period, realized_pnl, total_pnl FROM ({_JOB_ROWS})
    WHERE realized_pnl IS NOT NULL AND NOT isnan(realized_pnl)
    ORDER BY wallet_address, token_address, time_period LIMIT 1000
    """,
)

CHECK_INVARIANTS_SQL = _with(
    _PERIODS,
    f"""
    SELECT wallet_address, token_address, time_period, 'total_pnl_mismatch' AS violation FROM ({_JOB_ROWS})
    WHERE NOT coalesce(abs(total_pnl - (realized_pnl + unrealized_pnl)) <= 0.01, false)
    """,
)


TRADER_HOLDINGS_SQL = _with(
    _PERIODS,
    f"""
    SELECT leg_token, count(*) AS traders, CAST(min(rank) AS INTEGER) AS best_rank, sum(open_qty) AS open_qty,
        sum(open_cost) AS open_cost, sum(unrealized_pnl) AS unrealized_pnl
    FROM positions JOIN ({_RANKED}) ranked USING (wallet_address)
    WHERE positions.time_period = 'all' GROUP BY leg_token
    """,
)

TOKEN_PRICE_BARS_SQL = f"""
WITH sides AS (
    SELECT *, CASE WHEN (token_address = from_address) <> (token_address = to_address)
        THEN CASE WHEN token_address = from_address THEN from_amount ELSE to_amount END END AS amount
    FROM ({DEDUPE_WALLET_TRADES_SQL})
), priced AS (
    SELECT *, value_usd / amount AS price, (timestamp, transaction_hash, wallet_address) AS place FROM sides
    WHERE amount > 0 AND NOT isnan(amount) AND value_usd > 0 AND NOT isnan(value_usd)
)
SELECT token_address, date_trunc('hour', "timestamp") AS hour, arg_min(price, place) AS open, max(price) AS high,
    min(price) AS low, arg_max(price, place) AS close, sum(amount) AS volume, sum(value_usd) AS volume_usd, count(*) AS trades
FROM priced GROUP BY ALL
"""

DAILY_WALLET_FLOWS_SQL = f"""
SELECT wallet_address, CAST(timezone('UTC', "timestamp") AS DATE) AS day, leg_token,
    sum(CASE WHEN side = 'buy' THEN qty ELSE 0.0 END) AS bought_qty,
    sum(CASE WHEN side = 'sell' THEN qty ELSE 0.0 END) AS sold_qty,
    sum(CASE WHEN side = 'buy' THEN qty * unit_price ELSE 0.0 END) AS bought_usd,
    sum(CASE WHEN side = 'sell' THEN qty * unit_price ELSE 0.0 END) AS sold_usd,
    count(*) AS legs,
    sum(CASE WHEN side = 'buy' THEN qty * unit_price ELSE 0.0 END)
      - sum(CASE WHEN side = 'sell' THEN qty * unit_price ELSE 0.0 END) AS net_usd
FROM ({PRICE_LEGS_SQL})
GROUP BY 1, 2, 3
"""
