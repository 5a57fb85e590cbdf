"""Swap cleaning: webhook deliveries -> staged payloads -> one clean swap per signature.

The batch form of the flow that turns landed webhook deliveries into the clean swap
table, plus the views the signal flow reads from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.time import instant
from quarry.operators import swaps as ops
from quarry.operators.quality import schema_changes
from quarry.operators.tables import expire
from quarry.plans.common import AS_OF, load
from quarry.sources import webhooks

DELIVERY_COLUMNS = ["id", "payload", "received_at", "processed"]


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The delivery columns the swap jobs read."""
    return load(spark, root, "hook_deliveries", DELIVERY_COLUMNS)


def clean_swaps_of(hooks: DataFrame) -> DataFrame:
    """Clean swap rows of a delivery table: first delivery wins per signature."""
    return ops.clean_swaps(webhooks.delivery_swaps(hooks))


def webhook_swaps_job(spark: SparkSession, root: str) -> DataFrame:
    """The clean swap table over every landed delivery: one row per signature, the
    winner being the earliest received delivery (ties by smaller id)."""
    return clean_swaps_of(deliveries(spark, root))


def extract_swaps(spark: SparkSession, root: str) -> DataFrame:
    """At most one swap per delivery, before deduplication by signature."""
    hooks = deliveries(spark, root).select(F.col("id").alias("raw_id"), "payload")
    return webhooks.extract_swaps(hooks).select("raw_id", *[c for c in webhooks.SWAP_COLUMNS if c != "raw_id"])


def stage_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Unprocessed deliveries whose payload is valid JSON, keyed by raw id."""
    return webhooks.stage_webhooks(deliveries(spark, root))


def acknowledge_webhooks(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Deliveries to mark processed: unprocessed, staged and cited by a clean swap."""
    hooks = deliveries(spark, root)
    staged = webhooks.stage_webhooks(hooks).select(F.col("raw_id").alias("id"))
    cited = clean_swaps_of(hooks).select(F.col("raw_id").alias("id"))
    return ops.acknowledge(hooks, staged, cited, as_of)


def expire_staging(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Staging rows that survive the retention cut."""
    return expire(stage_webhooks(spark, root), "created_at", as_of, days)


def recent_swaps(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The ``n`` most recent clean swaps (a count window)."""
    return ops.recent_swaps(webhook_swaps_job(spark, root), n).drop("raw_id")


def swap_actions(spark: SparkSession, root: str) -> DataFrame:
    """Every clean swap as a buy of its to-token and a sell of its from-token."""
    return ops.swap_actions(webhook_swaps_job(spark, root))


def traded_tokens(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Distinct tokens on either side of the ``n`` most recent clean swaps."""
    return ops.traded_tokens(webhook_swaps_job(spark, root), n)


def lookback(spark: SparkSession, root: str, as_of: str = "2024-03-31 00:00:00", hours: int = 24) -> DataFrame:
    """Clean swaps at or after ``as_of`` minus ``hours``."""
    swaps = webhook_swaps_job(spark, root)
    return ops.lookback(swaps, instant(as_of), hours).select(
        "signature", "user_address", "swapfromtoken", "swaptotoken", "timestamp"
    )


SWAP_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("signature", T.StringType()),
        T.StructField("raw_id", T.LongType()),
        T.StructField("user_address", T.StringType()),
        T.StructField("swapfromtoken", T.StringType()),
        T.StructField("swapfromamount", T.DecimalType(38, 18)),
        T.StructField("swaptotoken", T.StringType()),
        T.StructField("swaptoamount", T.DecimalType(38, 18)),
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Schema drift of an incoming swap frame against the stored swap table.

    The incoming frame is the extracted swaps as a loosely typed producer would send
    them: without ``raw_id``, the from-amount as double, and an extra ``note`` column.
    """
    stored = webhook_swaps_job(spark, root).schema
    incoming = (
        extract_swaps(spark, root)
        .drop("raw_id")
        .withColumn("swapfromamount", F.col("swapfromamount").cast("double"))
        .withColumn("note", F.lit(None).cast("string"))
    )
    return schema_changes(spark, stored, incoming.schema)


# DuckDB statements stating what the queries above return, over views named as the tables.

EXTRACTED_SWAPS_SQL = """
WITH arrays AS (
    SELECT id AS raw_id, received_at, json_extract(payload, '$[0]') AS tx
    FROM hook_deliveries
    WHERE json_valid(payload) AND json_type(payload) = 'ARRAY' AND json_array_length(payload) > 0
), txs AS (
    SELECT raw_id, received_at, tx, json_array_length(tx, '$.tokenTransfers') AS n
    FROM arrays
    WHERE json_type(tx, '$.tokenTransfers') = 'ARRAY'
), sides AS (
    SELECT raw_id, received_at,
        json_extract_string(tx, '$.signature') AS signature,
        json_extract_string(tx, '$.tokenTransfers[0].fromUserAccount') AS user_address,
        json_extract_string(tx, '$.tokenTransfers[0].mint') AS swapfromtoken,
        TRY_CAST(json_extract_string(tx, '$.tokenTransfers[0].tokenAmount') AS DECIMAL(38, 18)) AS swapfromamount,
        json_extract_string(tx, '$.tokenTransfers[' || (n - 1) || '].mint') AS swaptotoken,
        TRY_CAST(json_extract_string(tx, '$.tokenTransfers[' || (n - 1) || '].tokenAmount') AS DECIMAL(38, 18)) AS swaptoamount,
        json_extract_string(tx, '$.source') AS source,
        to_timestamp(TRY_CAST(json_extract_string(tx, '$.timestamp') AS BIGINT)) AS "timestamp"
    FROM txs WHERE n > 0
)
SELECT * FROM sides
WHERE signature IS NOT NULL AND user_address IS NOT NULL AND swapfromtoken IS NOT NULL
  AND swaptotoken IS NOT NULL AND source IS NOT NULL AND source <> 'PUMP_FUN'
"""

EXTRACT_SWAPS_SQL = f"""
SELECT raw_id, signature, user_address, swapfromtoken, swapfromamount, swaptotoken, swaptoamount, source, "timestamp"
FROM ({EXTRACTED_SWAPS_SQL})
"""

WEBHOOK_SWAPS_JOB_SQL = f"""
SELECT signature, raw_id, user_address, swapfromtoken, swapfromamount, swaptotoken, swaptoamount, source, "timestamp"
FROM ({EXTRACTED_SWAPS_SQL})
QUALIFY row_number() OVER (PARTITION BY signature ORDER BY received_at, raw_id) = 1
"""

STAGE_WEBHOOKS_SQL = """
SELECT id AS raw_id, payload, received_at AS created_at
FROM hook_deliveries
WHERE NOT processed AND json_valid(payload)
"""

ACKNOWLEDGE_WEBHOOKS_SQL = f"""
SELECT id, true AS processed, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_at
FROM hook_deliveries
WHERE NOT processed AND json_valid(payload)
  AND id IN (SELECT raw_id FROM ({WEBHOOK_SWAPS_JOB_SQL}))
"""

EXPIRE_STAGING_SQL = f"""
SELECT * FROM ({STAGE_WEBHOOKS_SQL})
WHERE created_at IS NULL OR created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00'
"""

RECENT_SWAPS_SQL = f"""
SELECT signature, user_address, swapfromtoken, swapfromamount, swaptotoken, swaptoamount, source, "timestamp"
FROM ({WEBHOOK_SWAPS_JOB_SQL})
ORDER BY "timestamp" DESC NULLS LAST, signature
LIMIT 1000
"""

SWAP_ACTIONS_SQL = f"""
WITH clean AS ({WEBHOOK_SWAPS_JOB_SQL})
SELECT signature, 'buy' AS action, user_address, swaptotoken AS token_address, "timestamp"
FROM clean WHERE swaptotoken IS NOT NULL
UNION ALL
SELECT signature, 'sell' AS action, user_address, swapfromtoken AS token_address, "timestamp"
FROM clean WHERE swapfromtoken IS NOT NULL
"""

TRADED_TOKENS_SQL = f"""
WITH recent AS (
    SELECT * FROM ({WEBHOOK_SWAPS_JOB_SQL}) ORDER BY "timestamp" DESC NULLS LAST, signature LIMIT 100
)
SELECT DISTINCT token_address FROM (
    SELECT swapfromtoken AS token_address FROM recent
    UNION ALL
    SELECT swaptotoken FROM recent
)
WHERE token_address IS NOT NULL AND token_address <> ''
"""

LOOKBACK_SQL = f"""
SELECT signature, user_address, swapfromtoken, swaptotoken, "timestamp"
FROM ({WEBHOOK_SWAPS_JOB_SQL})
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-30 00:00:00+00'
"""
