"""Clean swap table and the views the signal flow takes from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.webhooks import SWAP_COLUMNS


def first_delivery_per_signature(swaps: DataFrame, order: Sequence[str] = ("received_at", "raw_id")) -> DataFrame:
    """One swap per signature: the one whose delivery sorts first by ``order``.

    Written as ``min`` over a struct so the choice is made by partial aggregation on the
    map side before the shuffle: a signature redelivered many times costs one row per map
    task, not one per delivery.
    """
    payload = [c for c in swaps.columns if c != "signature" and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    return swaps.groupBy("signature").agg(best).select("signature", "_best.*")


def clean_swaps(extracted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Swaps unique by signature over all history, insert-only.

    ``extracted`` carries ``received_at`` for the first-wins rule. Signatures already in
    ``existing`` are never rewritten.
    """
    winners = first_delivery_per_signature(extracted)
    if existing is not None:
        winners = winners.join(existing.select("signature"), "signature", "left_anti")
    return winners.select(*SWAP_COLUMNS)


def recent_swaps(swaps: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` most recent swaps: a count window, newest first, ties by signature.
    Planned as a top-k (TakeOrderedAndProject), so no global sort of the swap table."""
    return swaps.orderBy(F.col("timestamp").desc_nulls_last(), F.col("signature").asc()).limit(n)


def swap_actions(swaps: DataFrame) -> DataFrame:
    """Each swap as a buy of its to-token and a sell of its from-token, in one scan."""
    sides = F.array(
        F.struct(F.lit("buy").alias("action"), F.col("swaptotoken").alias("token_address")),
        F.struct(F.lit("sell").alias("action"), F.col("swapfromtoken").alias("token_address")),
    )
    return (
        swaps.select("signature", "user_address", "timestamp", F.explode(sides).alias("side"))
        .select("signature", "side.action", "user_address", "side.token_address", "timestamp")
        .filter(F.col("token_address").isNotNull())
    )


def traded_tokens(swaps: DataFrame, n: int = 100) -> DataFrame:
    """Distinct non-empty tokens on either side of the ``n`` most recent swaps."""
    recent = recent_swaps(swaps, n)
    return (
        recent.select(F.explode(F.array("swapfromtoken", "swaptotoken")).alias("token_address"))
        .filter(F.col("token_address").isNotNull() & (F.col("token_address") != ""))
        .distinct()
    )


def lookback(df: DataFrame, as_of: Column | str, hours: int = 24, ts: str = "timestamp") -> DataFrame:
    """Rows at or after ``as_of`` minus ``hours``; later rows stay (a lower bound only)."""
    cut = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return df.filter(F.col(ts) >= cut - F.make_dt_interval(hours=F.lit(hours)))


def acknowledge(hooks: DataFrame, staged_ids: DataFrame, cited_ids: DataFrame, as_of: Column | str) -> DataFrame:
    """Unprocessed deliveries whose id is both staged and cited by a clean swap, as the
    ``(id, processed, processed_at)`` update to apply to the delivery table.

    Both id sets are semi-joined, so a delivery is emitted once however many swaps or
    staging rows name it.
    """
    now = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return (
        hooks.filter(~F.col("processed"))
        .select("id")
        .join(staged_ids, "id", "left_semi")
        .join(cited_ids, "id", "left_semi")
        .select("id", F.lit(True).alias("processed"), now.alias("processed_at"))
    )
