"""Webhook deliveries: staging of valid JSON payloads and extraction of one swap per payload.

Payloads are parsed once into a VARIANT, which keeps mixed shapes (object instead of
array, empty arrays, ragged transfers) without failing the whole row and reads amounts
straight to exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import epoch_seconds
from quarry.sources.parsing import with_parsed

AMOUNT = "decimal(38,18)"

SWAP_COLUMNS = [
    "signature",
    "raw_id",
    "user_address",
    "swapfromtoken",
    "swapfromamount",
    "swaptotoken",
    "swaptoamount",
    "source",
    "timestamp",
]


def parsed_payload(col: str = "payload") -> Column:
    """The payload as VARIANT, or NULL when it is not valid JSON."""
    return F.try_parse_json(F.col(col))


def stage_webhooks(hooks: DataFrame, only_unprocessed: bool = True) -> DataFrame:
    """Staging rows: deliveries (by default only unprocessed ones) whose payload is any valid
    JSON value, keyed by ``raw_id``. No per-run cap: every due delivery is staged."""
    rows = hooks
    if only_unprocessed:
        rows = rows.filter(~F.col("processed"))
    return rows.filter(parsed_payload().isNotNull()).select(
        F.col("id").alias("raw_id"),
        F.col("payload"),
        F.col("received_at").alias("created_at"),
    )


def extract_swaps(
    deliveries: DataFrame,
    exclude_sources: Sequence[str] = ("PUMP_FUN",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """One swap per delivery from the first transaction's first and last token transfer.

    ``deliveries`` has ``raw_id`` and ``payload``; ``keep`` lists extra columns to carry
    (for example the delivery time used to pick a winner among redeliveries). The payload
    must be a non-empty array whose first element has a non-empty ``tokenTransfers`` array.
    A single transfer swaps a token with itself. Signature, user and both tokens must be
    present, and the source must be present and not excluded (case-sensitive).
    """
    doc = F.col("_doc")
    tx = F.try_variant_get(doc, "$[0]", "variant")
    transfers = F.try_variant_get(tx, "$.tokenTransfers", "array<variant>")
    first = F.try_element_at(transfers, F.lit(1))
    last = F.try_element_at(transfers, F.lit(-1))
    rows = with_parsed(deliveries.select("raw_id", "payload", *keep), "payload", "_doc").select(
        F.col("raw_id"),
        *[F.col(c) for c in keep],
        F.try_variant_get(tx, "$.signature", "string").alias("signature"),
        F.try_variant_get(first, "$.fromUserAccount", "string").alias("user_address"),
        F.try_variant_get(first, "$.mint", "string").alias("swapfromtoken"),
        F.try_variant_get(first, "$.tokenAmount", AMOUNT).alias("swapfromamount"),
        F.try_variant_get(last, "$.mint", "string").alias("swaptotoken"),
        F.try_variant_get(last, "$.tokenAmount", AMOUNT).alias("swaptoamount"),
        F.try_variant_get(tx, "$.source", "string").alias("source"),
        epoch_seconds(F.try_variant_get(tx, "$.timestamp", "bigint")).alias("timestamp"),
        F.size(transfers).alias("_n_transfers"),
    )
    ok = (
        (F.col("_n_transfers") > 0)
        & F.col("signature").isNotNull()
        & F.col("user_address").isNotNull()
        & F.col("swapfromtoken").isNotNull()
        & F.col("swaptotoken").isNotNull()
        & F.col("source").isNotNull()
    )
    if exclude_sources:
        ok = ok & ~F.col("source").isin(list(exclude_sources))
    return rows.filter(ok).drop("_n_transfers")


def delivery_swaps(hooks: DataFrame) -> DataFrame:
    """Swaps of every delivery, with the delivery time kept for first-wins deduplication."""
    return extract_swaps(
        hooks.select(F.col("id").alias("raw_id"), "payload", "received_at"),
        keep=("received_at",),
    )
