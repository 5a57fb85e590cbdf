"""Holder lists: the newest complete ones, what changed since the one before, and how much of
a token's supply its largest holders keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_lists(pages: DataFrame, count: int = 2) -> DataFrame:
    """Each token's ``count`` latest complete lists, as (token_address, request_id, age from 1
    for the newest, listed_at, supply, lists).

    A list is one request's pages. If one of them failed, the list would miss holders, so all
    of it is left out. ``lists`` is the number of lists returned for the token. Only one row
    per request is compared, never the holders."""
    lists = (
        pages.filter(F.col("token_address").isNotNull())
        .groupBy("token_address", "request_id")
        .agg(
            F.bool_and("complete").alias("_complete"),
            F.min("fetched_at").alias("listed_at"),
            F.min_by("supply", F.when(F.col("supply").isNotNull(), F.col("page"))).alias("supply"),
        )
        .filter("_complete")
        .drop("_complete")
    )
    newest = Window.partitionBy("token_address").orderBy(F.desc("listed_at"), F.desc("request_id"))
    latest = lists.withColumn("age", F.row_number().over(newest)).filter(F.col("age") <= count)
    return latest.withColumn("lists", F.count("*").over(Window.partitionBy("token_address")))


def _share(amount: Column, supply: Column) -> Column:
    return F.when((amount != 0) & (supply > 0), 100 * amount / supply)


def _listed(pages: DataFrame, lists: DataFrame) -> DataFrame:
    entries = pages.select("token_address", "request_id", F.inline("holders"))
    return entries.join(lists, ["token_address", "request_id"])


def newest_holders(pages: DataFrame) -> DataFrame:
    """Every token's newest complete list, one row per holder, trades not yet fetched."""
    held = _listed(pages, latest_lists(pages, 1)).groupBy("token_address", "wallet_address", "listed_at")
    amounts = held.agg(F.sum("amount").alias("holdings_amount"), F.max("supply").alias("supply"))
    return amounts.select(
        "token_address",
        "wallet_address",
        "holdings_amount",
        _share(F.col("holdings_amount"), F.col("supply")).alias("holdings_pct"),
        "supply",
        F.col("listed_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("fetched_txns"),
    )


def holder_changes(pages: DataFrame) -> DataFrame:
    """Holders whose amount differs between a token's two latest complete lists.

    Both lists are added up side by side in one aggregation per holder, so neither has to be
    joined to the other and a token with very many holders is reduced before the shuffle."""
    lists = latest_lists(pages).filter("lists = 2")
    amount = {age: F.sum(F.when(F.col("age") == age, F.col("amount")).otherwise(0.0)) for age in (1, 2)}
    held = (
        _listed(pages, lists.select("token_address", "request_id", "age"))
        .groupBy("token_address", "wallet_address")
        .agg(amount[2].alias("previous_amount"), amount[1].alias("current_amount"))
        .filter("previous_amount <> current_amount")
    )
    before, now = F.col("previous_amount"), F.col("current_amount")
    change = F.when(before == 0, "entered").when(now == 0, "left").when(now > before, "increased").otherwise("decreased")
    supply = lists.filter("age = 1").select("token_address", "supply")
    return held.join(supply, "token_address").select(
        "token_address", "wallet_address", before, now, change.alias("change"), _share(now, F.col("supply")).alias("holdings_pct")
    )


def holder_concentration(holders: DataFrame, top: int = 10) -> DataFrame:
    """Per token: number of holders with a positive amount, the share of supply held by
    the ``top`` largest (NULL without a positive supply) and the largest holder's share.

    The ``top`` holders per token are a row-number filter, which Spark applies on the map
    side before the shuffle, so a token with millions of holders sends only ``top`` rows
    per task."""
    held = holders.filter(F.col("holdings_amount") > 0)
    w = Window.partitionBy("token_address").orderBy(F.col("holdings_amount").desc(), F.col("wallet_address"))
    largest = (
        held.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= top)
        .groupBy("token_address")
        .agg(
            F.sum("holdings_amount").alias("_top_amount"),
            F.max("holdings_amount").alias("_max_amount"),
            F.max("supply").alias("_supply"),
        )
    )
    counts = held.groupBy("token_address").agg(F.count("*").alias("holders"))
    share = F.when(F.col("_supply") > 0, F.col("_top_amount") / F.col("_supply") * 100)
    first = F.when(F.col("_supply") > 0, F.col("_max_amount") / F.col("_supply") * 100)
    return counts.join(largest, "token_address").select(
        "token_address", "holders", share.alias(f"top{top}_pct"), first.alias("largest_pct")
    )
