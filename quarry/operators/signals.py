"""Buy/sell pressure per token, its enrichment with token dimensions, and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.labels import age_label, risk_label, title_words
from quarry.functions.time import epoch_seconds, instant, token_age_days
from quarry.operators.keys import first_per_key
from quarry.operators.swaps import recent_swaps, swap_actions, traded_tokens
from quarry.session import materialize

SIGNAL_TYPES = ("most_unique_buyers", "most_unique_sellers", "most_net_buyers")

MART_COLUMNS = [
    "token_address",
    "unique_buyers",
    "unique_sellers",
    "net_buyers",
    "latest_activity",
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
]


def _side_flags(actions: DataFrame) -> DataFrame:
    return actions.withColumns(
        {
            "_buy": F.col("action") == "buy",
            "_sell": F.col("action") == "sell",
        }
    )


def token_activity(actions: DataFrame) -> DataFrame:
    """Per token: distinct buyers, distinct sellers, their difference and latest activity.

    Two partial aggregations instead of two DISTINCT counts: first one row per
    (token, user) with the sides it took, then counts per token. Both combine on the
    map side, so a hot token or a hot wallet does not land whole in one task.
    """
    per_user = (
        _side_flags(actions)
        .groupBy("token_address", "user_address")
        .agg(
            F.max("_buy").alias("_bought"),
            F.max("_sell").alias("_sold"),
            F.max("timestamp").alias("_latest"),
        )
    )
    return (
        per_user.groupBy("token_address")
        .agg(
            F.count_if(F.col("_bought") & F.col("user_address").isNotNull()).alias("unique_buyers"),
            F.count_if(F.col("_sold") & F.col("user_address").isNotNull()).alias("unique_sellers"),
            F.max("_latest").alias("latest_activity"),
        )
        .withColumn("net_buyers", F.col("unique_buyers") - F.col("unique_sellers"))
        .select("token_address", "unique_buyers", "unique_sellers", "net_buyers", "latest_activity")
    )


def signal_label(buyers: Column, sellers: Column) -> Column:
    """Dominant side; a tie goes to buyers. ``most_net_buyers`` cannot win, because
    max(b, s) >= |b - s|, and is kept out of the expression for that reason."""
    return F.when(buyers >= sellers, F.lit("most_unique_buyers")).otherwise(F.lit("most_unique_sellers"))


def score_signals(activity: DataFrame) -> DataFrame:
    """Adds ``signal_type`` and ``score = greatest(buyers, sellers)``."""
    return activity.withColumns(
        {
            "signal_type": signal_label(F.col("unique_buyers"), F.col("unique_sellers")),
            "score": F.greatest("unique_buyers", "unique_sellers").cast("bigint"),
        }
    )


def latest_follower_counts(followers: DataFrame) -> DataFrame:
    """Distinct handles (exact text, NULL not counted) in each token's latest scrape."""
    per_scrape = followers.groupBy("token_address", "scraped_at").agg(
        F.count_distinct("follower_handle").alias("twitter_followers")
    )
    latest = F.max(F.struct("scraped_at", "twitter_followers")).alias("_latest")
    return per_scrape.groupBy("token_address").agg(latest).select("token_address", "_latest.*")


def latest_risk(scans: DataFrame) -> DataFrame:
    """Latest scan per token: newest ``scraped_at``, then highest score, NULLs last."""
    return first_per_key(
        scans.select("token_address", "scraped_at", "snifscore"),
        ["token_address"],
        [("scraped_at", "desc", "last"), ("snifscore", "desc", "last")],
    )


def earliest_creation(origins: DataFrame) -> DataFrame:
    """Earliest creation record per token: smallest block time (NULL last), then tx hash."""
    return first_per_key(
        origins.select("token_address", "block_unix_time", "tx_hash", "block_human_time"),
        ["token_address"],
        [("block_unix_time", "asc", "last"), ("tx_hash", "asc", "last")],
    )


def first_per_key_report(scans: DataFrame, origins: DataFrame) -> DataFrame:
    """Both first-per-key picks in one table: ``risk`` and ``creation`` rows."""
    risk = latest_risk(scans).select(
        F.lit("risk").alias("kind"),
        "token_address",
        F.col("scraped_at").alias("at"),
        F.col("snifscore").cast("double").alias("value"),
    )
    creation = earliest_creation(origins).select(
        F.lit("creation").alias("kind"),
        "token_address",
        epoch_seconds(F.col("block_unix_time")).alias("at"),
        F.lit(None).cast("double").alias("value"),
    )
    return risk.unionByName(creation)


def enrich_tokens(
    scored: DataFrame,
    profiles: DataFrame,
    origins: DataFrame,
    risk_scans: DataFrame,
    followers: DataFrame,
    as_of: str | Column,
    bounded_tokens: int | None = None,
) -> DataFrame:
    """Left-join scored tokens to profile, earliest creation, latest risk score and latest
    follower count, with defaults.

    When the caller knows the scored set is bounded (``bounded_tokens`` = its maximum row
    count, e.g. two tokens per swap of a top-n window), each dimension is first semi-joined
    to a broadcast of the token list, so only the needed dimension rows are aggregated and
    shuffled however large the dimensions grow.
    """
    keys = scored.select("token_address")
    if bounded_tokens is not None:
        keys = F.broadcast(keys.distinct())

        def narrow(df: DataFrame) -> DataFrame:
            return df.join(keys, "token_address", "left_semi")
    else:

        def narrow(df: DataFrame) -> DataFrame:
            return df

    profile = narrow(profiles).select("token_address", "symbol", "name", "website", "twitter", "logo_uri")
    creation = earliest_creation(narrow(origins)).select(
        "token_address", F.col("block_human_time").alias("creation_time")
    )
    risk = latest_risk(narrow(risk_scans)).select("token_address", F.col("snifscore").alias("_score"))
    fans = latest_follower_counts(narrow(followers)).select("token_address", F.col("twitter_followers").alias("_fans"))
    joined = (
        scored.join(profile, "token_address", "left")
        .join(creation, "token_address", "left")
        .join(risk, "token_address", "left")
        .join(fans, "token_address", "left")
    )
    return joined.select(
        *scored.columns,
        F.coalesce("symbol", F.lit("Unknown")).alias("symbol"),
        F.coalesce("name", F.lit("Unknown Token")).alias("name"),
        "website",
        "twitter",
        "logo_uri",
        "creation_time",
        token_age_days(F.col("creation_time"), as_of).alias("token_age_days"),
        F.coalesce(F.col("_score").cast("double"), F.lit(0.0)).alias("snifscore"),
        F.coalesce("_fans", F.lit(0)).cast("bigint").alias("twitter_followers"),
    )


def active_tokens(
    swaps: DataFrame,
    profiles: DataFrame,
    origins: DataFrame,
    risk_scans: DataFrame,
    followers: DataFrame,
    as_of: str | Column,
    n: int = 1000,
    k: int = 15,
) -> DataFrame:
    """The mart: top ``k`` tokens by score over the ``n`` most recent swaps, enriched.

    The recent window is a top-n, so everything after it works on at most ``2n`` tokens;
    the dimensions are narrowed to those tokens before any aggregation. The ``n`` swaps
    are written once to the checkpoint folder, so the activity and the four dimension
    filters read them instead of each recomputing the swap table.
    """
    recent = materialize(recent_swaps(swaps, n).select("signature", "user_address", "swapfromtoken", "swaptotoken", "timestamp"))
    scored = score_signals(token_activity(swap_actions(recent)))
    enriched = enrich_tokens(scored, profiles, origins, risk_scans, followers, as_of, bounded_tokens=2 * n)
    return enriched.select(*MART_COLUMNS).orderBy(F.col("score").desc(), F.col("token_address")).limit(k)


ALERT_KINDS = {
    "most_unique_buyers": ("initial_accumulation", 80),
    "most_unique_sellers": ("distribution", 75),
    "most_net_buyers": ("strong_accumulation", 85),
}
DEFAULT_ALERT = ("unknown", 70)


def alert_text(mart: DataFrame) -> DataFrame:
    """One alert message per mart token. The follower count is the real one; a NULL
    Twitter value is treated as empty."""
    age = age_label(F.col("token_age_days"))
    risk = risk_label(F.col("snifscore"))
    title = title_words(F.col("signal_type"))
    twitter = F.coalesce(F.col("twitter"), F.lit(""))
    message = F.concat_ws(
        "\n",
        F.concat(title, F.lit(": "), F.col("symbol"), F.lit(" ("), F.col("name"), F.lit(")")),
        F.concat(F.lit("Age: "), age, F.lit(" | Risk: "), risk),
        F.concat(
            F.lit("Unique buyers: "),
            F.col("unique_buyers").cast("string"),
            F.lit(" | Unique sellers: "),
            F.col("unique_sellers").cast("string"),
        ),
        F.concat(F.lit("Followers: "), F.col("twitter_followers").cast("string"), F.lit(" | Twitter: "), twitter),
        F.concat(F.lit("Token: "), F.col("token_address")),
    )
    return mart.select(
        "token_address",
        age.alias("age_label"),
        risk.alias("risk_label"),
        title.alias("signal_title"),
        message.alias("message"),
    )


def emit_signals(
    mart: DataFrame,
    history: DataFrame,
    as_of: str | Column,
    top: int = 5,
    hours: int = 24,
) -> DataFrame:
    """Top ``top`` mart tokens, then minus tokens signalled strictly within ``hours`` before
    ``as_of``; dropped tokens are not replaced."""
    now = instant(as_of)
    best = mart.orderBy(F.col("score").desc(), F.col("token_address")).limit(top)
    recent = history.filter(F.col("detected_at") > now - F.make_dt_interval(hours=F.lit(hours))).select(
        "token_address"
    )
    kept = best.join(recent, "token_address", "left_anti")
    kind = F.col("signal_type")
    new_type = F.lit(DEFAULT_ALERT[0])
    confidence = F.lit(DEFAULT_ALERT[1])
    for label, (name, conf) in reversed(list(ALERT_KINDS.items())):
        new_type = F.when(kind == label, F.lit(name)).otherwise(new_type)
        confidence = F.when(kind == label, F.lit(conf)).otherwise(confidence)
    messages = alert_text(kept).select("token_address", "message")
    return kept.join(messages, "token_address").select(
        "token_address",
        new_type.alias("signal_type"),
        confidence.cast("int").alias("confidence"),
        (F.col("unique_buyers") + F.col("unique_sellers")).cast("bigint").alias("wallet_count"),
        now.alias("detected_at"),
        "message",
    )


def refresh_candidates(
    swaps: DataFrame,
    profiles: DataFrame,
    origins: DataFrame,
    as_of: str | Column,
    n: int = 100,
    max_age_days: int = 7,
) -> DataFrame:
    """Tokens of the ``n`` most recent swaps whose metadata is missing or stale
    (``metadata``) or whose creation record is missing (``creation``).

    These tokens, two per swap at most, are found once and written; the dimension tables are
    narrowed to them before anything is compared."""
    now = instant(as_of)
    tokens = materialize(traded_tokens(swaps, n))

    def missing_from(table: DataFrame, dimension: str) -> DataFrame:
        known = table.select("token_address").join(F.broadcast(tokens), "token_address", "left_semi").distinct()
        return tokens.join(F.broadcast(known), "token_address", "left_anti").withColumn("dimension", F.lit(dimension))

    fresh = profiles.filter(
        (F.coalesce("updated_at", "created_at") >= now - F.make_dt_interval(days=F.lit(max_age_days)))
        & F.col("twitter").isNotNull()
        & (F.col("twitter") != "")
    )
    return missing_from(fresh, "metadata").unionByName(missing_from(origins, "creation"))


def daily_token_activity(swaps: DataFrame) -> DataFrame:
    """Per token and UTC day over all swaps: distinct buyers and sellers, net, label,
    score and the number of distinct swaps touching the token that day.

    First one row per (token, day, user) with the sides it took and its swap count, then
    per (token, day); both stages combine on the map side. Swaps are unique by
    signature, so a swap touches a token once unless it is a self-swap, whose sell row
    is not counted again.
    """
    self_swap = F.coalesce(F.col("swapfromtoken") == F.col("swaptotoken"), F.lit(False))
    per_user = (
        swaps.withColumn("_self", self_swap)
        .select(
            "user_address",
            F.to_date("timestamp").alias("day"),
            "_self",
            F.inline(
                F.array(
                    F.struct(F.lit(True).alias("_buy"), F.col("swaptotoken").alias("token_address")),
                    F.struct(F.lit(False).alias("_buy"), F.col("swapfromtoken").alias("token_address")),
                )
            ),
        )
        .filter(F.col("token_address").isNotNull())
        .groupBy("token_address", "day", "user_address")
        .agg(
            F.max("_buy").alias("_bought"),
            F.max(~F.col("_buy")).alias("_sold"),
            F.count_if(F.col("_buy") | ~F.col("_self")).alias("_swaps"),
        )
    )
    return (
        per_user.groupBy("token_address", "day")
        .agg(
            F.count_if(F.col("_bought") & F.col("user_address").isNotNull()).alias("unique_buyers"),
            F.count_if(F.col("_sold") & F.col("user_address").isNotNull()).alias("unique_sellers"),
            F.sum("_swaps").cast("bigint").alias("swaps"),
        )
        .withColumn("net_buyers", F.col("unique_buyers") - F.col("unique_sellers"))
        .transform(score_signals)
        .select(
            "token_address", "day", "unique_buyers", "unique_sellers", "net_buyers", "signal_type", "score", "swaps"
        )
    )


def approx_token_traders(swaps: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct buyers and sellers per token (DataSketches HLL sketches).

    A sketch stays a short exact list while a token has few users and becomes a dense
    ``2**lg_config_k``-bucket array only for busy tokens, so the long tail of tokens is
    cheap; sketches merge on the map side, so the hot token costs one sketch per map
    task. At ``lg_config_k`` 16 the dense error is about 0.4 %, well inside 2 %."""
    actions = swap_actions(swaps)
    buyers = F.when(F.col("action") == "buy", F.col("user_address"))
    sellers = F.when(F.col("action") == "sell", F.col("user_address"))
    return actions.groupBy("token_address").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(buyers, lg_config_k)).alias("approx_buyers"),
        F.hll_sketch_estimate(F.hll_sketch_agg(sellers, lg_config_k)).alias("approx_sellers"),
    )


def signal_outcomes(signals: DataFrame, actions: DataFrame, hours: int = 24) -> DataFrame:
    """For each signal, the token's distinct buyers, distinct sellers and swaps in the
    ``hours`` after it (later than the signal, up to and including its end).

    A range join done as an equi-join: each signal is expanded to the (token, UTC day)
    keys its window touches and joined with the actions of those days, then filtered
    to the exact window. A busy token pairs each action only with the few signals of
    its own day, never with all of the token's signals. Signals without activity get
    zeros."""
    sig = signals.select("token_address", "detected_at", "signal_type").distinct()
    end = F.col("detected_at") + F.make_dt_interval(hours=F.lit(hours))
    days = sig.withColumn("_end", end).withColumn(
        "day", F.explode(F.sequence(F.to_date("detected_at"), F.to_date("_end")))
    )
    acts = actions.withColumn("day", F.to_date("timestamp"))
    keys = ["token_address", "detected_at", "signal_type"]
    hits = (
        acts.join(days, ["token_address", "day"])
        .filter((F.col("timestamp") > F.col("detected_at")) & (F.col("timestamp") <= F.col("_end")))
        .groupBy(*keys)
        .agg(
            F.count_distinct(F.when(F.col("action") == "buy", F.col("user_address"))).alias("buyers_24h"),
            F.count_distinct(F.when(F.col("action") == "sell", F.col("user_address"))).alias("sellers_24h"),
            F.count_distinct("signature").alias("swaps_24h"),
        )
    )
    return sig.join(hits, keys, "left").select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("buyers_24h", "sellers_24h", "swaps_24h")],
    )
