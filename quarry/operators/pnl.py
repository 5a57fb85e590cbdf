"""Wallet profit and loss: trade deduplication, priced legs, FIFO lot matching, open
positions, mark prices and per-wallet / per-token metrics.

FIFO matching is expressed with windows, not a per-key loop. Per (wallet, token), legs
run in order; with B and S the running bought and sold quantities, the running matched
quantity is ``E = S - max(0, running max of (S - B))`` (sales beyond the open lots are
discarded, never shorted). A buy owns the interval ``[B - qty, B)`` of the cumulative
quantity axis and a sale owns ``[E_prev, E)``. Both families of intervals tile the axis,
so every match is one segment between consecutive interval ends: a descending sweep over
the ends, carrying the last buy and last sale seen, yields each (lot, sale) pair and its
quantity without a join that is quadratic per key. Quantities are exact decimals so the
tiling leaves no floating-point slivers.

Trades are shuffled once, by wallet; copies are dropped, legs made and both passes run where they
land. Only the trades of busy wallets, those with very many, are dealt to tasks by position, and
busy positions, those with very many legs, are never sorted whole in one task. Their rows are dealt to tasks by
ranges of their order, about as many to each, so that a position is cut into pieces of similar
size. Running sums run per piece and are shifted by the totals of earlier pieces; the sweep runs
per piece of the quantity axis, starting from the owners carried down from the pieces above.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import instant
from quarry.operators.keys import first_by
from quarry.session import materialize

ALL_TOKENS = "ALL_TOKENS"
PERIOD_DAYS = {"week": 7, "month": 30, "quarter": 90}
PERIODS = ("all", "week", "month", "quarter")
# Quantities on the cumulative axis, as multiples of the power of ten of their position's
# largest one: 11 integer digits for the sums, and 23 others, more than a double can tell apart.
# Kept below precision 38 and cast back after every step, so sums never shed scale.
QTY = "decimal(34,23)"
# Positions, and wallets, are counted in so many slots; those of a slot with more legs, or trades,
# than this are busy.
POSITION_SLOTS, BUSY_LEGS = 1 << 17, 200_000

TRADE_COLUMNS = [
    "wallet_address",
    "token_address",
    "transaction_hash",
    "transaction_type",
    "timestamp",
    "from_address",
    "from_amount",
    "to_address",
    "to_amount",
    "base_price",
    "quote_price",
    "value_usd",
    "created_at",
]


def present(c: Column) -> Column:
    """The value, or NULL when it is NULL or NaN (both mean missing)."""
    return F.when(~F.isnan(c), c)


def usable(c: Column) -> Column:
    """The value when present and non-zero, else NULL."""
    v = present(c)
    return F.when(v != 0, v)


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per (wallet, tracked token, hash): earliest ``created_at`` wins, then
    earliest ``processed_at`` (NULL last). Planned as a top-1 per key, reduced on the map
    side before the shuffle."""
    return first_by(
        trades,
        ["wallet_address", "token_address", "transaction_hash"],
        [F.col("created_at").asc_nulls_last(), F.col("processed_at").asc_nulls_last()],
    ).select(*TRADE_COLUMNS)


def period_filter(period: str, as_of: Column | str) -> Column:
    """Scope of a period: the last 7, 30 or 90 days inclusive; anything else is all."""
    days = PERIOD_DAYS.get(period)
    if days is None:
        return F.lit(True)
    return F.col("timestamp") >= instant(as_of) - F.make_dt_interval(days=F.lit(days))


def touches(token: str | None) -> Column:
    """Whether a trade has ``token`` on any side (always true without a token)."""
    if token is None:
        return F.lit(True)
    return (F.col("token_address") == token) | (F.col("from_address") == token) | (F.col("to_address") == token)


def trade_scope(trades: DataFrame, as_of: Column | str, token: str | None = None, period: str = "all") -> DataFrame:
    """Trades in scope for one token (any side) and one period."""
    return trades.filter(touches(token) & period_filter(period, as_of))


def with_periods(trades: DataFrame, as_of: Column | str, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Each trade once per period whose scope holds it (``time_period`` column), in one
    scan: a recent trade is in every period, an old one only in ``all``."""
    tags = F.array(*[F.when(period_filter(p, as_of), F.lit(p)) for p in periods])
    return trades.withColumn("time_period", F.explode(F.array_compact(tags)))


def trade_sides(trades: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every trade once per token it touches (``leg_token``), with all that the results of a wallet
    and token are made from, so that these need only one shuffle.

    ``side``, ``qty`` and ``unit_price`` describe the leg; ``qty`` is NULL if the trade has none
    there. ``trade_price`` is the trade's own price, unless it only tracks the token."""
    value = present(F.col("value_usd"))
    fallback = F.coalesce(usable(F.col("base_price")), usable(F.col("quote_price")))
    has_price = (value > 0) | fallback.isNotNull()
    tracked = F.col("token_address")

    def side(name: str | None, token: str, qty: Column, price: Column, rank: int) -> Column:
        counts = (qty > 0) & has_price & F.col(token).isNotNull()
        return F.struct(
            F.col(token).alias("leg_token"),
            F.lit(name).cast("string").alias("side"),
            F.lit(rank).alias("side_rank"),
            F.when(counts, qty).alias("qty"),
            F.when(counts, F.when(value > 0, value / qty).otherwise(fallback)).alias("unit_price"),
            price.alias("trade_price"),
        )

    none = F.lit(None).cast("double")
    sides = F.array(
        side("sell", "from_address", present(F.col("from_amount")), fallback, 0),
        side("buy", "to_address", present(F.col("to_amount")), fallback, 1),
        F.when(
            ~(tracked.eqNullSafe(F.col("from_address")) | tracked.eqNullSafe(F.col("to_address"))),
            side(None, "token_address", none, none, 2),
        ),
    )
    return trades.select(
        *keys, "wallet_address", "transaction_hash", "token_address", "timestamp", F.inline(F.array_compact(sides))
    )


def price_legs(trades: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each swap as a priced sell leg of its from-token, then a buy leg of its to-token.

    Unit price is ``value_usd / qty`` when the value is positive, else the first present
    non-zero of base and quote price; a swap with no price gives no legs. ``keys`` are
    extra grouping columns carried along (for example ``time_period``).
    """
    return trade_sides(trades, keys).filter(F.col("qty").isNotNull()).drop("trade_price")


def _zero() -> Column:
    return F.lit(0).cast(QTY)


def _leg_order() -> list[Column]:
    return [F.col("timestamp"), F.col("transaction_hash"), F.col("side_rank"), F.col("token_address")]


def _shifted(number: Column, power: Column) -> Column:
    """``number`` times ten to the ``power``, as text, so that no digit changes."""
    text = number.cast("string")
    own = F.when(text.contains("E"), F.substring_index(text, "E", -1).cast("int")).otherwise(0)
    return F.concat(F.substring_index(text, "E", 1), F.lit("E"), (own + power).cast("string"))


def _pieces(rows: DataFrame, order: Sequence[Column], name: str, count: int | None) -> DataFrame:
    """Number the ranges that rows are dealt to in ``order``; equal rows share a range."""
    dealt = rows.repartitionByRange(*([count] if count else []), *order)
    return dealt.withColumn(name, F.spark_partition_id())


def _countable(legs: DataFrame) -> DataFrame:
    return legs.filter((F.col("qty") > 0) & (F.col("qty") < float("inf")))


def lot_axis(
    legs: DataFrame,
    keys: Sequence[str] = (),
    pieces: int | None = None,
    as_of: Column | str | None = None,
    named: bool = True,
) -> DataFrame:
    """Legs with their interval on the cumulative quantity axis of their position.

    Adds ``power`` (the power of ten that quantities are multiples of), ``q`` (the leg's
    quantity), ``b_end`` (running bought quantity), ``e_prev`` and ``e_end`` (running matched
    quantity before and after a sale) and ``e_final`` (all matched quantity of the key).
    ``pieces`` is the number of ranges the legs are cut into (default: the shuffle's). With
    ``as_of`` every leg counts in each period that holds it (key ``time_period``), and is copied for
    them only after the shuffles. Hash and tracked token are kept only if ``named``.

    Tables with a row per key, or per key and range, are written before they are joined: their size
    is known then, and while they are small the legs are not shuffled for them.
    """
    position = [*keys, "wallet_address", "leg_token"]
    part = position if as_of is None else ["time_period", *position]
    chunk = [*part, "_tb"]

    def counted(rows: DataFrame) -> DataFrame:
        return rows if as_of is None else with_periods(rows, as_of)

    legs = _countable(legs)
    powers = materialize(counted(legs).groupBy(*part).agg(F.floor(F.log10(F.max("qty"))).cast("int").alias("power")))
    dealt = _pieces(legs, [*map(F.col, position), *_leg_order()], "_tb", pieces).repartition(*position, "_tb")
    legs = counted(dealt).join(powers, part).withColumn("q", _shifted(F.col("qty"), -F.col("power")).cast(QTY))
    q = F.col("q")
    is_buy = F.col("side") == "buy"
    signed = F.when(is_buy, -q).otherwise(q)
    run = Window.partitionBy(*chunk).orderBy(*_leg_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*chunk).orderBy(*_leg_order()).rowsBetween(Window.unboundedPreceding, -1)
    local = legs.withColumns(
        {
            "_lb": F.sum(F.when(is_buy, q).otherwise(_zero())).over(run).cast(QTY),
            "_ln": F.sum(signed).over(run).cast(QTY),
        }
    ).withColumns({"_lmax": F.max("_ln").over(run), "_lmax_prev": F.max("_ln").over(before)})
    # Read twice below (bucket totals, then the join back): written once.
    local = materialize(local if named else local.drop("transaction_hash", "token_address"))
    buckets = local.groupBy(*chunk).agg(
        F.sum(F.when(is_buy, F.col("q")).otherwise(_zero())).cast(QTY).alias("_tb_b"),
        F.sum(F.when(is_buy, -F.col("q")).otherwise(F.col("q"))).cast(QTY).alias("_tb_n"),
        F.max("_ln").alias("_tb_max"),
    )
    earlier = Window.partitionBy(*part).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumns(
        {
            "_off_b": F.coalesce(F.sum("_tb_b").over(earlier), _zero()).cast(QTY),
            "_off_n": F.coalesce(F.sum("_tb_n").over(earlier), _zero()).cast(QTY),
        }
    ).withColumn("_peak", (F.col("_off_n") + F.col("_tb_max")).cast(QTY))
    offsets = offsets.withColumn("_off_max", F.max("_peak").over(earlier))
    totals = offsets.groupBy(*part).agg(
        (F.sum("_tb_b").cast(QTY) + F.sum("_tb_n").cast(QTY) - F.greatest(_zero(), F.max("_peak")))
        .cast(QTY)
        .alias("e_final")
    )
    # Key totals go onto the small per-(key, piece) table first, so the legs are joined on
    # (key, piece) only, the partitioning their windows already have.
    per_chunk = materialize(offsets.select(*chunk, "_off_b", "_off_n", "_off_max").join(totals, part))
    axis = local.join(per_chunk, chunk)
    net = (F.col("_off_n") + F.col("_ln")).cast(QTY)
    b_end = (F.col("_off_b") + F.col("_lb")).cast(QTY)
    d_now = F.greatest(_zero(), F.coalesce(F.col("_off_max"), _zero()), (F.col("_off_n") + F.col("_lmax")).cast(QTY))
    d_prev = F.greatest(
        _zero(),
        F.coalesce(F.col("_off_max"), _zero()),
        F.coalesce((F.col("_off_n") + F.col("_lmax_prev")).cast(QTY), _zero()),
    )
    s_now = (b_end + net).cast(QTY)
    return axis.withColumns(
        {
            "b_end": b_end,
            "e_end": (s_now - d_now).cast(QTY),
            "e_prev": F.when(~is_buy, ((s_now - F.col("q")).cast(QTY) - d_prev).cast(QTY)),
        }
    ).drop("_lb", "_ln", "_lmax", "_lmax_prev", "_off_b", "_off_n", "_off_max", "_tb")


def _ends(axis: DataFrame, part: Sequence[str], named: bool, about: Sequence[str] = ()) -> DataFrame:
    """Ends ``pos`` of the intervals that lots and sales own, with the owner in ``buy`` or
    ``sale``: its price and time, and if ``named`` its hash and tracked token. With columns
    ``about`` the other rows stay too, as ends at 0 that nobody owns."""
    names = [F.col("transaction_hash").alias("hash"), F.col("token_address").alias("token")] if named else []
    lot = F.struct(*names, F.col("unit_price").alias("price"), F.col("timestamp").alias("ts"))
    is_buy = F.col("side") == "buy"
    is_end = is_buy | (F.col("e_end") > F.col("e_prev"))
    return (axis if about else axis.filter(is_end)).select(
        *part,
        *about,
        "power",
        F.when(is_end, F.when(is_buy, F.col("b_end")).otherwise(F.col("e_end"))).otherwise(_zero()).alias("pos"),
        F.when(is_end & is_buy, lot).alias("buy"),
        F.when(is_end & ~is_buy, lot).alias("sale"),
    )


def _whole_segments(legs: DataFrame, keys: Sequence[str], named: bool, about: Sequence[str] = ()) -> DataFrame:
    """Segments of positions that are sorted whole; nothing is shuffled if ``legs`` are
    already dealt by position. Rows without ``side`` and ``qty`` move nothing; with columns
    ``about`` every row is returned, if only as a segment of length 0."""
    part = [*keys, "wallet_address", "leg_token"]
    ordered = Window.partitionBy(*part).orderBy(*_leg_order())
    run = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    largest = F.max("qty").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    q, is_buy = F.col("q"), F.col("side") == "buy"
    axis = (
        legs.withColumn("power", F.floor(F.log10(largest)).cast("int"))
        .withColumn("q", _shifted(F.col("qty"), -F.col("power")).cast(QTY))
        .withColumns(
            {
                "b_end": F.sum(F.when(is_buy, q).otherwise(_zero())).over(run).cast(QTY),
                "_net": F.sum(F.when(is_buy, -q).otherwise(q)).over(run).cast(QTY),
            }
        )
        .withColumns({"_peak": F.max("_net").over(run), "_peak_prev": F.max("_net").over(before)})
    )
    sold = (F.col("b_end") + F.col("_net")).cast(QTY)
    lost, lost_before = F.greatest(_zero(), F.col("_peak")), F.greatest(_zero(), F.col("_peak_prev"))
    axis = axis.withColumns({"e_end": (sold - lost).cast(QTY), "e_prev": ((sold - q).cast(QTY) - lost_before).cast(QTY)})
    down = Window.partitionBy(*part).orderBy(F.col("pos").desc())
    sweep = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _ends(axis, part, named, about).select(
        *part,
        *about,
        "power",
        (F.col("pos") - F.coalesce(F.lead("pos", 1).over(down), _zero())).cast(QTY).alias("seg"),
        F.last("buy", ignorenulls=True).over(sweep).alias("b"),
        F.last("sale", ignorenulls=True).over(sweep).alias("s"),
    )


def _cut_segments(axis: DataFrame, keys: Sequence[str], named: bool, pieces: int | None = None) -> DataFrame:
    """Segments of positions whose axis is cut into pieces with about as many ends each; each
    piece is swept on its own, starting from the owners carried down from the pieces above it."""
    part = [*keys, "wallet_address", "leg_token"]
    # Read by the pieces' marks and the sweep: written once.
    chunked = materialize(_pieces(_ends(axis, part, named), [*map(F.col, part), F.col("pos")], "_c", pieces))
    chunk = [*part, "_c"]
    marks = chunked.groupBy(*chunk).agg(
        F.min(F.when(F.col("buy").isNotNull(), F.struct("pos", "buy"))).alias("_low_buy"),
        F.min(F.when(F.col("sale").isNotNull(), F.struct("pos", "sale"))).alias("_low_sale"),
        F.max("pos").alias("_high"),
    )
    above = Window.partitionBy(*part).orderBy(F.col("_c").desc()).rowsBetween(Window.unboundedPreceding, -1)
    below = Window.partitionBy(*part).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carries = marks.select(
        *chunk,
        F.last("_low_buy", ignorenulls=True).over(above)["buy"].alias("_carry_buy"),
        F.last("_low_sale", ignorenulls=True).over(above)["sale"].alias("_carry_sale"),
        F.coalesce(F.last("_high", ignorenulls=True).over(below), _zero()).alias("_floor"),
    )
    down = Window.partitionBy(*chunk).orderBy(F.col("pos").desc())
    sweep = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return chunked.join(materialize(carries), chunk).select(
        *part,
        "power",
        (F.col("pos") - F.coalesce(F.lead("pos", 1).over(down), F.col("_floor"))).cast(QTY).alias("seg"),
        F.coalesce(F.last("buy", ignorenulls=True).over(sweep), F.col("_carry_buy")).alias("b"),
        F.coalesce(F.last("sale", ignorenulls=True).over(sweep), F.col("_carry_sale")).alias("s"),
    )


def _busy(rows: DataFrame, keys: Sequence[str]) -> tuple[Column, bool]:
    """Whether a row's ``keys`` have very many rows, and whether any do."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(POSITION_SLOTS))
    counts = rows.groupBy(slot.alias("slot")).count()
    slots = [r["slot"] for r in counts.filter(F.col("count") > BUSY_LEGS).collect()]
    return slot.isin(slots), bool(slots)


def by_wallets(
    trades: DataFrame, results: Callable[[DataFrame, bool], DataFrame], copies: bool = False
) -> DataFrame:
    """``results`` of all trades, from one call for ordinary wallets, whose trades then lie in one
    task each (second argument true), and one for busy wallets, if there are any.

    Ordinary wallets' trades are shuffled only here. ``trades`` are read more than once, so they
    should be a table; with ``copies`` they hold rows that :func:`dedupe_trades` drops."""
    is_busy, any_busy = _busy(trades, ["wallet_address"])
    ordinary = trades.filter(~is_busy).repartition("wallet_address")
    found = results(dedupe_trades(ordinary) if copies else ordinary, True)
    if not any_busy:
        return found
    busy = trades.filter(is_busy)
    if copies:
        busy = materialize(dedupe_trades(busy).drop("transaction_type", "created_at"))
    return found.unionByName(results(busy, False))


def _dealt(rows: DataFrame, as_of: Column | str | None, whole: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Rows of ordinary positions, shuffled by position, and those of busy ones, if any; all rows as
    they are if each position is ``whole`` in one task already. With ``as_of`` every ordinary row counts
    in each period that holds it (key ``time_period``), and is copied for them only after the shuffle."""
    if whole:
        return rows if as_of is None else with_periods(rows, as_of), None
    position = ["wallet_address", "leg_token"]
    is_busy, any_busy = _busy(rows, position)
    ordinary = rows.filter(~is_busy).repartition(*position)
    ordinary = ordinary if as_of is None else with_periods(ordinary, as_of)
    return ordinary, rows.filter(is_busy) if any_busy else None


def _owned(segments: DataFrame) -> DataFrame:
    return segments.filter((F.col("seg") > 0) & F.col("b").isNotNull())


def _busy_segments(legs: DataFrame, keys: Sequence[str], named: bool, as_of: Column | str | None) -> DataFrame:
    axis = lot_axis(legs, keys, as_of=as_of, named=named)
    return _owned(_cut_segments(axis, keys if as_of is None else [*keys, "time_period"], named))


def lot_segments(
    legs: DataFrame,
    keys: Sequence[str] = (),
    as_of: Column | str | None = None,
    named: bool = True,
    whole: bool = False,
) -> list[DataFrame]:
    """Segments of the quantity axis, each with the lot ``b`` and the sale ``s`` that own it (no
    sale: still open), in one table for ordinary and one for busy positions.

    ``legs`` are read more than once, so they should be a table or a projection of one. With
    ``as_of`` every leg counts in each period that holds it (key ``time_period``). ``whole``: each
    position lies in one task already."""
    legs = _countable(legs).dropna(subset=[*keys, "wallet_address", "leg_token"])
    ordinary, busy = _dealt(legs, as_of, whole)
    periods = ["time_period"] if as_of is not None else []
    found = [_owned(_whole_segments(ordinary, [*keys, *periods], named))]
    return found if busy is None else [*found, _busy_segments(busy, keys, named, as_of)]


def fifo_matches(
    legs: DataFrame,
    keys: Sequence[str] = (),
    axis: DataFrame | None = None,
    pieces: int | None = None,
    whole: bool = False,
) -> DataFrame:
    """One row per (lot, sale) pair with positive matched quantity, first in first out.

    The sweep orders each key's interval ends from the top down; the owner of the
    segment just below an end is the last buy end and the last sale end seen. With ``axis``
    or ``pieces`` every position is cut into pieces, else only busy ones are, and none if each is
    ``whole`` in one task already."""
    if axis is None and pieces is None:
        segs = reduce(DataFrame.unionByName, lot_segments(legs, keys, whole=whole))
    else:
        axis = materialize(lot_axis(legs, keys, pieces)) if axis is None else axis
        segs = _cut_segments(axis, keys, True, pieces)
    segs = segs.filter((F.col("seg") > 0) & F.col("s").isNotNull() & F.col("b").isNotNull())
    qty = _shifted(F.col("seg"), F.col("power")).cast("double")
    return segs.select(
        *keys,
        "wallet_address",
        "leg_token",
        F.col("b.hash").alias("buy_hash"),
        F.col("b.token").alias("buy_token_address"),
        F.col("s.hash").alias("sell_hash"),
        F.col("s.token").alias("sell_token_address"),
        qty.alias("qty"),
        F.col("b.price").alias("buy_price"),
        F.col("s.price").alias("sell_price"),
        (qty * F.col("b.price")).alias("cost"),
        (qty * F.col("s.price")).alias("proceeds"),
        (qty * F.col("s.price") - qty * F.col("b.price")).alias("pnl"),
        ((F.unix_micros(F.col("s.ts")) - F.unix_micros(F.col("b.ts"))) / F.lit(3_600_000_000)).alias("holding_hours"),
    )


def last_prices(trades: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per wallet and token (either side), the price of the latest trade that has one:
    base price if usable, else quote price; base price whichever side the token is on.
    A ``max_by`` aggregation, combined on the map side."""
    price = F.coalesce(usable(F.col("base_price")), usable(F.col("quote_price")))
    order = F.struct("timestamp", "transaction_hash", "token_address")
    return (
        trades.withColumn("_price", price)
        .filter(F.col("_price").isNotNull())
        .select(
            *keys,
            "wallet_address",
            F.explode(F.array_distinct(F.array("from_address", "to_address"))).alias("leg_token"),
            F.struct(F.col("_price").alias("mark_price"), F.col("timestamp")).alias("_mark"),
            order.alias("_order"),
        )
        .filter(F.col("leg_token").isNotNull())
        .groupBy(*keys, "wallet_address", "leg_token")
        .agg(F.max_by("_mark", "_order").alias("_m"))
        .select(*keys, "wallet_address", "leg_token", "_m.mark_price", "_m.timestamp")
    )


def open_positions(
    legs: DataFrame, marks: DataFrame, keys: Sequence[str] = (), axis: DataFrame | None = None
) -> DataFrame:
    """Unmatched parts of lots per wallet and token, valued at the mark price.

    A lot's open part is whatever of ``[b_end - qty, b_end)`` lies above the key's total
    matched quantity."""
    part = [*keys, "wallet_address", "leg_token"]
    if axis is None:
        segs = reduce(DataFrame.unionByName, lot_segments(legs, keys, named=False))
        lots = segs.filter(F.col("s").isNull()).select(*part, "power", F.col("seg").alias("open_q"), F.col("b.price").alias("unit_price"))
    else:
        axis = axis.filter(F.col("side") == "buy")
        start = (F.col("b_end") - F.col("q")).cast(QTY)
        open_part = F.greatest(_zero(), (F.col("b_end") - F.greatest(start, F.col("e_final"))).cast(QTY))
        lots = axis.select(*part, "power", open_part.alias("open_q"), "unit_price").filter(F.col("open_q") > 0)
    quantity = _shifted(F.col("open_q"), F.col("power")).cast("double")
    held = lots.groupBy(*part, "power").agg(
        F.sum("open_q").alias("_open"), F.sum(quantity * F.col("unit_price")).alias("open_cost")
    )
    held = held.withColumn("open_qty", _shifted(F.col("_open"), F.col("power")).cast("double"))
    valued = held.join(marks.select(*part, "mark_price"), part, "left")
    unrealized = F.when(
        F.col("mark_price").isNotNull(), F.col("open_qty") * F.col("mark_price") - F.col("open_cost")
    ).otherwise(F.lit(0.0))
    return valued.select(*part, "open_qty", "open_cost", "mark_price", unrealized.alias("unrealized_pnl"))


def _summed(segments: DataFrame, part: Sequence[str], others: Sequence[Column] = ()) -> DataFrame:
    """Segments added up per position: those with a lot and a sale are matches, those with a lot
    alone are open. ``others`` are further aggregates."""
    cost, proceeds = F.col("qty") * F.col("b.price"), F.col("qty") * F.col("s.price")
    matched, still_open = F.col("s").isNotNull(), F.col("b").isNotNull() & F.col("s").isNull()
    hours = (F.unix_micros(F.col("s.ts")) - F.unix_micros(F.col("b.ts"))) / F.lit(3_600_000_000)
    sums = segments.withColumn("qty", _shifted(F.col("seg"), F.col("power")).cast("double")).groupBy(*part).agg(
        F.count_if(matched).alias("trade_count"),
        F.sum(F.when(matched, cost)).alias("total_bought"),
        F.sum(proceeds).alias("total_sold"),
        F.sum(proceeds - cost).alias("realized_pnl"),
        F.count_if(proceeds - cost > 0).alias("wins"),
        F.sum(hours).alias("holding_sum"),
        F.max("power").alias("_power"),
        F.sum(F.when(still_open, F.col("seg"))).alias("_open"),
        F.sum(F.when(still_open, cost)).alias("open_cost"),
        *others,
    )
    return sums.withColumn("open_qty", _shifted(F.col("_open"), F.col("_power")).cast("double")).drop("_open", "_power")


def position_sums(legs: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Additive results per wallet and token (and period, with ``as_of``): match count, cost,
    proceeds, PnL, wins and summed holding hours of its matches, and quantity and cost of what
    is still open (NULL if nothing is). One pass of lot matching gives both."""
    part = [*(["time_period"] if as_of is not None else []), "wallet_address", "leg_token"]
    return reduce(DataFrame.unionByName, [_summed(s, part) for s in lot_segments(legs, as_of=as_of, named=False)])


def position_results(sides: DataFrame, as_of: Column | str | None = None, whole: bool = False) -> DataFrame:
    """:func:`position_sums` of every wallet and token that :func:`trade_sides` names, with
    ``mark_price`` (the price of its latest trade that has one), ``unrealized_pnl`` of what is
    open, first and last trade time, and ``traded`` (whether it has a leg at all).

    All of it comes from the rows that lot matching sorts anyway, so nothing is shuffled or
    joined a second time, nor at all if each position is ``whole`` in one task already. Else
    ``sides`` are read more than once, so they should be a projection of a table."""
    keys = ["time_period"] if as_of is not None else []
    part = [*keys, "wallet_address", "leg_token"]
    ordinary, busy = _dealt(sides, as_of, whole)
    order = F.when(F.col("trade_price").isNotNull(), F.struct("timestamp", "transaction_hash", "token_address"))
    mark = F.max_by("trade_price", order)
    spans = [F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.bool_or("traded").alias("traded")]

    counted = (F.col("qty") < float("inf")) & F.col("wallet_address").isNotNull()
    # In the order of the matching, so that both share one sort.
    position = Window.partitionBy(*part).orderBy(*_leg_order()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = ordinary.withColumns({"traded": F.col("qty").isNotNull(), "mark_price": mark.over(position)})
    rows = rows.withColumns({c: F.when(counted, F.col(c)) for c in ("side", "qty")})
    segs = _whole_segments(rows, keys, False, ["timestamp", "traded", "mark_price"])
    owned = (F.col("seg") > 0) & F.col("b").isNotNull()
    segs = segs.withColumns({c: F.when(owned, F.col(c)) for c in ("seg", "b", "s")})
    found = _summed(segs, part, [*spans, F.max("mark_price").alias("mark_price")])
    if busy is not None:
        sums = _summed(_busy_segments(busy.drop("trade_price"), [], False, as_of), part)
        about = busy if as_of is None else with_periods(busy, as_of)
        about = about.withColumn("traded", F.col("qty").isNotNull()).groupBy(*part).agg(*spans, mark.alias("mark_price"))
        found = found.unionByName(about.join(sums, part, "left"))
    price = F.col("mark_price")
    gain = F.when(price.isNotNull(), F.col("open_qty") * price - F.col("open_cost")).otherwise(F.lit(0.0))
    return found.withColumn("unrealized_pnl", F.when(F.col("open_qty").isNotNull(), gain))


def wallet_results(positions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows of :func:`position_results` added up per wallet (and period)."""
    added = ("trade_count", "total_bought", "total_sold", "realized_pnl", "wins", "holding_sum", "unrealized_pnl")
    return positions.groupBy(*keys, "wallet_address").agg(
        *[F.sum(c).alias(c) for c in added], F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )


def pnl_metrics(results: DataFrame, group: Sequence[str]) -> DataFrame:
    """Realized, unrealized and total PnL, win rate, ROI, holding time, amounts and frequency
    from :func:`position_results` or :func:`wallet_results`, which have a row per ``group``.
    Groups without a match report zeros and NULL times."""
    n = F.coalesce(F.col("trade_count"), F.lit(0)).cast("bigint")
    has = n > 0
    bought = F.coalesce(F.col("total_bought"), F.lit(0.0))
    sold = F.coalesce(F.col("total_sold"), F.lit(0.0))
    realized = F.coalesce(F.col("realized_pnl"), F.lit(0.0))
    unrealized = F.coalesce(F.col("unrealized_pnl"), F.lit(0.0))
    days = F.floor((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(86_400_000_000))
    return results.select(
        *group,
        realized.alias("realized_pnl"),
        unrealized.alias("unrealized_pnl"),
        (realized + unrealized).alias("total_pnl"),
        F.when(has, 100.0 * F.col("wins") / n).otherwise(F.lit(0.0)).alias("win_rate"),
        F.when(bought != 0, 100.0 * (sold - bought) / bought).otherwise(F.lit(0.0)).alias("roi"),
        F.when(has, F.col("holding_sum") / n).otherwise(F.lit(0.0)).alias("avg_holding_time"),
        bought.alias("total_bought"),
        sold.alias("total_sold"),
        n.alias("trade_count"),
        F.when(has, (bought + sold) / (2.0 * n)).otherwise(F.lit(0.0)).alias("avg_transaction_amount_usd"),
        F.when(has, n / F.greatest(F.lit(1), days)).otherwise(F.lit(0.0)).cast("double").alias("trade_frequency_daily"),
        F.when(has, F.col("_first")).alias("first_transaction"),
        F.when(has, F.col("_last")).alias("last_transaction"),
    )


def pending_wallets(trades: DataFrame, limit: int = 10_000, min_trades: int = 2) -> DataFrame:
    """Wallets ordered by unprocessed trades (most first), limited, then kept if they
    have at least ``min_trades`` trades in all."""
    counts = trades.groupBy("wallet_address").agg(
        F.count_if(~F.coalesce(F.col("processed_for_pnl"), F.lit(False))).alias("pending_trades"),
        F.count("*").alias("total_trades"),
    )
    top = (
        counts.filter(F.col("pending_trades") > 0)
        .orderBy(F.col("pending_trades").desc(), F.col("wallet_address"))
        .limit(limit)
    )
    return top.filter(F.col("total_trades") >= min_trades)


def diagnose_trades(trades: DataFrame, first_n: int = 5) -> DataFrame:
    """Per-wallet diagnostics of the stored trade rows."""
    value = present(F.col("value_usd"))
    missing = value.isNull()
    two_sided = (F.col("from_amount") > 0) & (F.col("to_amount") > 0)
    stats = trades.groupBy("wallet_address").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("transaction_type") == "BUY").alias("buy_count"),
        F.count_if(F.col("transaction_type") == "SELL").alias("sell_count"),
        F.count_if(F.col("transaction_type") == "UNKNOWN").alias("unknown_count"),
        F.count_distinct("from_address").alias("distinct_from_tokens"),
        F.count_distinct("to_address").alias("distinct_to_tokens"),
        F.count_if(two_sided).alias("two_sided"),
        F.count_if(two_sided & (missing | (value == 0))).alias("two_sided_no_value"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.avg(value).alias("value_mean"),
        F.min(value).alias("value_min"),
        F.max(value).alias("value_max"),
        F.count_if(missing).alias("missing_value"),
        (F.count_if(F.col("from_amount") == 0) + F.count_if(F.col("to_amount") == 0)).alias("zero_amounts"),
    )
    w = Window.partitionBy("wallet_address").orderBy("timestamp", "transaction_hash")
    first_rows = (
        trades.select("wallet_address", "timestamp", "transaction_hash")
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= first_n)
        .groupBy("wallet_address")
        .agg(F.sort_array(F.collect_list(F.struct("_rn", "transaction_hash"))).alias("_first"))
        .select("wallet_address", F.transform("_first", lambda x: x["transaction_hash"]).alias("first_hashes"))
    )
    issues = F.array_compact(
        F.array(
            F.when(F.col("missing_value") > 0, F.lit("missing_value_usd")),
            F.when(F.col("zero_amounts") > 0, F.lit("zero_amounts")),
        )
    )
    return stats.join(first_rows, "wallet_address").select(
        "wallet_address",
        *[c for c in stats.columns if c != "wallet_address"],
        issues.alias("issues"),
        "first_hashes",
    )
