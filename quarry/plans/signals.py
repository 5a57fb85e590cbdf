"""Signal flow: which tokens are most wallets buying or selling right now, enriched with
token dimensions, and the alerts sent for them under a cooldown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import token_age_days as age_days
from quarry.operators import signals as ops
from quarry.operators.quality import table_tests
from quarry.operators.swaps import recent_swaps, swap_actions
from quarry.plans.common import AS_OF, load
from quarry.session import materialize
from quarry.plans import swaps as swaps_sql
from quarry.plans.swaps import stage_webhooks, webhook_swaps_job


def _dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "profiles": load(
            spark, root, "token_profiles", ["token_address", "symbol", "name", "website", "twitter", "logo_uri"]
        ),
        "origins": load(spark, root, "token_origins", ["token_address", "block_unix_time", "tx_hash", "block_human_time"]),
        "risk_scans": load(spark, root, "token_risk_scans", ["token_address", "scraped_at", "snifscore"]),
        "followers": load(spark, root, "token_follower_scrapes", ["token_address", "follower_handle", "scraped_at"]),
    }


def _recent_activity(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    recent = materialize(
        recent_swaps(webhook_swaps_job(spark, root), n).select("signature", "user_address", "swapfromtoken", "swaptotoken", "timestamp")
    )
    return ops.token_activity(swap_actions(recent))


def active_tokens_job(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 1000, k: int = 15) -> DataFrame:
    """The active-token mart: top ``k`` tokens by distinct buyers or sellers in the last
    ``n`` clean swaps, with profile, age, risk score and follower count."""
    return ops.active_tokens(webhook_swaps_job(spark, root), **_dimensions(spark, root), as_of=as_of, n=n, k=k)


def token_activity(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Distinct buyers and sellers per token in the ``n`` most recent swaps."""
    return _recent_activity(spark, root, n)


def score_signals(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Dominant side and score per recently active token."""
    return ops.score_signals(_recent_activity(spark, root, n)).select(
        "token_address", "unique_buyers", "unique_sellers", "net_buyers", "signal_type", "score"
    )


def enrich_tokens(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 1000) -> DataFrame:
    """Scored recent tokens joined to their dimensions, with defaults."""
    scored = ops.score_signals(_recent_activity(spark, root, n))
    enriched = ops.enrich_tokens(scored, **_dimensions(spark, root), as_of=as_of, bounded_tokens=2 * n)
    return enriched.select(
        "token_address",
        "signal_type",
        "score",
        "symbol",
        "name",
        "website",
        "twitter",
        "logo_uri",
        "creation_time",
        "token_age_days",
        "snifscore",
        "twitter_followers",
    )


def latest_follower_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct follower handles in each token's latest scrape."""
    return ops.latest_follower_counts(_dimensions(spark, root)["followers"])


def token_age_days(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Whole days from each token's creation time to ``as_of``."""
    origins = load(spark, root, "token_origins", ["token_address", "block_human_time"])
    return origins.withColumn("token_age_days", age_days(F.col("block_human_time"), as_of))


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest risk scan and earliest creation record per token, in one table."""
    dims = _dimensions(spark, root)
    return ops.first_per_key_report(dims["risk_scans"], dims["origins"])


def signal_alerts_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Signals to emit now: top 5 mart tokens minus those signalled in the last 24 hours."""
    mart = active_tokens_job(spark, root, as_of)
    history = load(spark, root, "signal_log", ["token_address", "detected_at"])
    return ops.emit_signals(mart, history, as_of)


def alert_text(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The alert message of every mart token."""
    return ops.alert_text(active_tokens_job(spark, root, as_of))


def token_refresh_candidates(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Tokens of the last 100 swaps whose profile is missing or stale, or whose creation
    record is missing."""
    profiles = load(spark, root, "token_profiles", ["token_address", "twitter", "created_at", "updated_at"])
    origins = load(spark, root, "token_origins", ["token_address"])
    return ops.refresh_candidates(webhook_swaps_job(spark, root), profiles, origins, as_of)


def daily_token_activity(spark: SparkSession, root: str) -> DataFrame:
    """Buy and sell pressure per token and UTC day over all clean swaps."""
    return ops.daily_token_activity(webhook_swaps_job(spark, root))


def approx_token_traders(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers and sellers per token over all clean swaps."""
    return ops.approx_token_traders(webhook_swaps_job(spark, root))


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Activity after each logged signal: distinct buyers, sellers and swaps of the
    token in the next 24 hours, to see how often a signal was followed through."""
    signals = load(spark, root, "signal_log", ["token_address", "detected_at", "signal_type"])
    return ops.signal_outcomes(signals, swap_actions(webhook_swaps_job(spark, root)))


def check_table(spark: SparkSession, root: str) -> DataFrame:
    """Declared column tests of the mart, the swap table and the staging table."""
    mart = table_tests(
        active_tokens_job(spark, root),
        "active_tokens_job",
        not_null=["token_address", "unique_buyers", "unique_sellers", "net_buyers", "signal_type", "score", "symbol"],
        accepted={"signal_type": list(ops.SIGNAL_TYPES)},
    )
    swaps = table_tests(
        webhook_swaps_job(spark, root), "webhook_swaps_job", not_null=["signature", "timestamp"], unique=["signature"]
    )
    staging = table_tests(stage_webhooks(spark, root), "stage_webhooks", not_null=["raw_id", "payload"], unique=["raw_id"])
    return mart.unionByName(swaps).unionByName(staging)


# DuckDB statements stating what the queries above return, over views named as the tables.

_ACTIVITY_SQL = f"""
WITH recent AS ({swaps_sql.RECENT_SWAPS_SQL}),
actions AS (
    SELECT 'buy' AS action, user_address, swaptotoken AS token_address, "timestamp" FROM recent WHERE swaptotoken IS NOT NULL
    UNION ALL
    SELECT 'sell', user_address, swapfromtoken, "timestamp" FROM recent WHERE swapfromtoken IS NOT NULL
)
SELECT token_address,
    COUNT(DISTINCT CASE WHEN action = 'buy' THEN user_address END) AS unique_buyers,
    COUNT(DISTINCT CASE WHEN action = 'sell' THEN user_address END) AS unique_sellers,
    COUNT(DISTINCT CASE WHEN action = 'buy' THEN user_address END)
      - COUNT(DISTINCT CASE WHEN action = 'sell' THEN user_address END) AS net_buyers,
    MAX("timestamp") AS latest_activity
FROM actions
GROUP BY token_address
"""

TOKEN_ACTIVITY_SQL = _ACTIVITY_SQL

_SCORED_SQL = f"""
SELECT *,
    CASE WHEN unique_buyers >= unique_sellers THEN 'most_unique_buyers' ELSE 'most_unique_sellers' END AS signal_type,
    greatest(unique_buyers, unique_sellers) AS score
FROM ({_ACTIVITY_SQL})
"""

SCORE_SIGNALS_SQL = f"""
SELECT token_address, unique_buyers, unique_sellers, net_buyers, signal_type, score FROM ({_SCORED_SQL})
"""

LATEST_FOLLOWER_COUNTS_SQL = """
WITH latest AS (
    SELECT token_address, max(scraped_at) AS scraped_at FROM token_follower_scrapes GROUP BY token_address
)
SELECT l.token_address, l.scraped_at, COUNT(DISTINCT f.follower_handle) AS twitter_followers
FROM latest l
LEFT JOIN token_follower_scrapes f
  ON f.token_address = l.token_address AND f.scraped_at IS NOT DISTINCT FROM l.scraped_at
GROUP BY l.token_address, l.scraped_at
"""

TOKEN_AGE_DAYS_SQL = """
SELECT token_address, block_human_time,
    CAST(floor((epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(TRY_CAST(block_human_time AS TIMESTAMPTZ))) / 86400) AS BIGINT)
      AS token_age_days
FROM token_origins
"""

FIRST_PER_KEY_SQL = """
SELECT 'risk' AS kind, token_address, scraped_at AS "at", snifscore AS value
FROM token_risk_scans
QUALIFY row_number() OVER (PARTITION BY token_address ORDER BY scraped_at DESC NULLS LAST, snifscore DESC NULLS LAST) = 1
UNION ALL
SELECT 'creation', token_address, to_timestamp(block_unix_time), CAST(NULL AS DOUBLE)
FROM token_origins
QUALIFY row_number() OVER (PARTITION BY token_address ORDER BY block_unix_time ASC NULLS LAST, tx_hash ASC NULLS LAST) = 1
"""

_ENRICHED_SQL = f"""
WITH scored AS ({_SCORED_SQL}),
creation AS (
    SELECT token_address, block_human_time FROM token_origins
    QUALIFY row_number() OVER (PARTITION BY token_address ORDER BY block_unix_time ASC NULLS LAST, tx_hash ASC NULLS LAST) = 1
),
risk AS (
    SELECT token_address, snifscore FROM token_risk_scans
    QUALIFY row_number() OVER (PARTITION BY token_address ORDER BY scraped_at DESC NULLS LAST, snifscore DESC NULLS LAST) = 1
),
fans AS ({LATEST_FOLLOWER_COUNTS_SQL})
SELECT s.*,
    coalesce(p.symbol, 'Unknown') AS symbol,
    coalesce(p.name, 'Unknown Token') AS name,
    p.website, p.twitter, p.logo_uri,
    c.block_human_time AS creation_time,
    CAST(floor((epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(TRY_CAST(c.block_human_time AS TIMESTAMPTZ))) / 86400) AS BIGINT)
      AS token_age_days,
    coalesce(r.snifscore, 0.0) AS snifscore,
    coalesce(f.twitter_followers, 0) AS twitter_followers
FROM scored s
LEFT JOIN token_profiles p USING (token_address)
LEFT JOIN creation c USING (token_address)
LEFT JOIN risk r USING (token_address)
LEFT JOIN fans f USING (token_address)
"""

ENRICH_TOKENS_SQL = f"""
SELECT token_address, signal_type, score, symbol, name, website, twitter, logo_uri, creation_time,
    token_age_days, snifscore, twitter_followers
FROM ({_ENRICHED_SQL})
"""

ACTIVE_TOKENS_JOB_SQL = f"""
SELECT token_address, unique_buyers, unique_sellers, net_buyers, latest_activity, signal_type, score, symbol, name,
    website, twitter, logo_uri, creation_time, token_age_days, snifscore, twitter_followers
FROM ({_ENRICHED_SQL})
ORDER BY score DESC, token_address
LIMIT 15
"""

_SIGNAL_ALERTS_SQL = f"""
WITH top5 AS (SELECT * FROM ({ACTIVE_TOKENS_JOB_SQL}) ORDER BY score DESC, token_address LIMIT 5)
SELECT token_address,
    CASE signal_type WHEN 'most_unique_buyers' THEN 'initial_accumulation' WHEN 'most_unique_sellers' THEN 'distribution'
        WHEN 'most_net_buyers' THEN 'strong_accumulation' ELSE 'unknown' END AS signal_type,
    CAST(CASE signal_type WHEN 'most_unique_buyers' THEN 80 WHEN 'most_unique_sellers' THEN 75
        WHEN 'most_net_buyers' THEN 85 ELSE 70 END AS INTEGER) AS confidence,
    unique_buyers + unique_sellers AS wallet_count,
    TIMESTAMPTZ '2024-04-01 00:00:00+00' AS detected_at
FROM top5
WHERE token_address NOT IN (
    SELECT token_address FROM signal_log WHERE detected_at > TIMESTAMPTZ '2024-03-31 00:00:00+00'
)
"""

TOKEN_REFRESH_CANDIDATES_SQL = f"""
WITH tokens AS ({swaps_sql.TRADED_TOKENS_SQL})
SELECT token_address, 'metadata' AS dimension FROM tokens
WHERE token_address NOT IN (
    SELECT token_address FROM token_profiles
    WHERE coalesce(updated_at, created_at) >= TIMESTAMPTZ '2024-03-25 00:00:00+00'
      AND twitter IS NOT NULL AND twitter <> ''
)
UNION ALL
SELECT token_address, 'creation' FROM tokens
WHERE token_address NOT IN (SELECT token_address FROM token_origins)
"""

DAILY_TOKEN_ACTIVITY_SQL = f"""
WITH clean AS ({swaps_sql.WEBHOOK_SWAPS_JOB_SQL}),
actions AS (
    SELECT signature, 'buy' AS action, user_address, swaptotoken AS token_address, "timestamp" FROM clean
    WHERE swaptotoken IS NOT NULL
    UNION ALL
    SELECT signature, 'sell', user_address, swapfromtoken, "timestamp" FROM clean WHERE swapfromtoken IS NOT NULL
),
daily AS (
    SELECT token_address, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
        COUNT(DISTINCT CASE WHEN action = 'buy' THEN user_address END) AS unique_buyers,
        COUNT(DISTINCT CASE WHEN action = 'sell' THEN user_address END) AS unique_sellers,
        COUNT(DISTINCT signature) AS swaps
    FROM actions GROUP BY 1, 2
)
SELECT token_address, day, unique_buyers, unique_sellers, unique_buyers - unique_sellers AS net_buyers,
    CASE WHEN unique_buyers >= unique_sellers THEN 'most_unique_buyers' ELSE 'most_unique_sellers' END AS signal_type,
    greatest(unique_buyers, unique_sellers) AS score, swaps
FROM daily
"""

CHECK_TABLE_SQL = f"""
WITH mart AS ({ACTIVE_TOKENS_JOB_SQL}), clean AS ({swaps_sql.WEBHOOK_SWAPS_JOB_SQL}), staging AS ({swaps_sql.STAGE_WEBHOOKS_SQL})
SELECT 'active_tokens_job' AS model, 'token_address' AS column_name, 'not_null' AS test, count_if(token_address IS NULL) AS failures FROM mart
UNION ALL SELECT 'active_tokens_job', 'unique_buyers', 'not_null', count_if(unique_buyers IS NULL) FROM mart
UNION ALL SELECT 'active_tokens_job', 'unique_sellers', 'not_null', count_if(unique_sellers IS NULL) FROM mart
UNION ALL SELECT 'active_tokens_job', 'net_buyers', 'not_null', count_if(net_buyers IS NULL) FROM mart
UNION ALL SELECT 'active_tokens_job', 'signal_type', 'not_null', count_if(signal_type IS NULL) FROM mart
UNION ALL SELECT 'active_tokens_job', 'score', 'not_null', count_if(score IS NULL) FROM mart
UNION ALL SELECT 'active_tokens_job', 'symbol', 'not_null', count_if(symbol IS NULL) FROM mart
UNION ALL SELECT 'active_tokens_job', 'signal_type', 'accepted_values',
    count_if(signal_type IS NOT NULL AND signal_type NOT IN ('most_unique_buyers', 'most_unique_sellers', 'most_net_buyers'))
    FROM mart
UNION ALL SELECT 'webhook_swaps_job', 'signature', 'not_null', count_if(signature IS NULL) FROM clean
UNION ALL SELECT 'webhook_swaps_job', 'timestamp', 'not_null', count_if("timestamp" IS NULL) FROM clean
UNION ALL SELECT 'webhook_swaps_job', 'signature', 'unique', coalesce(sum(c), 0) FROM (
    SELECT count(*) AS c FROM clean WHERE signature IS NOT NULL GROUP BY signature HAVING count(*) > 1)
UNION ALL SELECT 'stage_webhooks', 'raw_id', 'not_null', count_if(raw_id IS NULL) FROM staging
UNION ALL SELECT 'stage_webhooks', 'payload', 'not_null', count_if(payload IS NULL) FROM staging
UNION ALL SELECT 'stage_webhooks', 'raw_id', 'unique', coalesce(sum(c), 0) FROM (
    SELECT count(*) AS c FROM staging WHERE raw_id IS NOT NULL GROUP BY raw_id HAVING count(*) > 1)
"""

SIGNAL_OUTCOMES_SQL = f"""
WITH acts AS ({swaps_sql.SWAP_ACTIONS_SQL}),
sig AS (SELECT DISTINCT token_address, detected_at, signal_type FROM signal_log)
SELECT s.token_address, s.detected_at, s.signal_type,
    count(DISTINCT CASE WHEN a.action = 'buy' THEN a.user_address END) AS buyers_24h,
    count(DISTINCT CASE WHEN a.action = 'sell' THEN a.user_address END) AS sellers_24h,
    count(DISTINCT a.signature) AS swaps_24h
FROM sig s
LEFT JOIN acts a
  ON a.token_address = s.token_address AND a."timestamp" > s.detected_at
 AND a."timestamp" <= s.detected_at + INTERVAL 24 HOUR
GROUP BY 1, 2, 3
"""
