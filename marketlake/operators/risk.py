"""Risk and sizing over many accounts at once: margin, ratios, lots and protective prices.

Each calculation that a trading tool makes for one account and one symbol is a
job over a table of requests or positions here. Latest quotes and specs are
per-symbol tables (one row per instrument); per-account inputs join on
``login``. Where the tool would raise for one input, the row gets NULL results
(and an ``error`` code where the output has one).

Margin uses :mod:`marketlake.functions.margin` (a linear model by default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    is_finite,
    is_finite_positive,
    round_half_even,
    not_empty,
)
from marketlake.functions.margin import (
    MarginModel,
    linear_margin,
    min_volume_if_affordable,
    normalize_volume,
    valid_margin,
    volume_by_margin,
)
from marketlake.operators.market import clean_requests, latest_quotes, latest_specs

SIDES = ("BUY", "SELL")


def spread_ratio(ticks: DataFrame) -> DataFrame:
    """Relative spread ``(ask - bid) / mid`` of each symbol's latest valid quote."""
    q = latest_quotes(ticks)
    return q.select(
        "symbol", "bid", "ask",
        ((F.col("ask") - F.col("bid")) / ((F.col("ask") + F.col("bid")) / 2)).alias("ratio"),
    )


def valid_positions(positions: DataFrame) -> DataFrame:
    """Positions with a symbol, a finite positive volume and a known side (0 buy, 1 sell)."""
    return positions.where(
        F.col("symbol").isNotNull() & is_finite_positive("volume") & F.col("type").isin(0, 1)
    )


def market_state(symbols: DataFrame, ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest spec and latest valid quote per instrument, computed once per job.

    Jobs that need them in several branches pass these same two DataFrames
    down, so each branch plans the same subtree and Spark reuses one exchange
    (one scan of the ticks) instead of aggregating quotes per branch.
    """
    return latest_specs(symbols), latest_quotes(ticks)


def market_table(
    symbols: DataFrame, ticks: DataFrame, state: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Latest spec and latest valid quote per instrument, one row per symbol."""
    spec, quotes = state or market_state(symbols, ticks)
    return spec.join(quotes, "symbol", "left")


def normalize_request_volumes(requests: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each request's volume rounded down to a tradable lot of its symbol's latest spec."""
    req = clean_requests(requests)
    spec = latest_specs(symbols).select("symbol", "volume_min", "volume_max", "volume_step")
    joined = req.join(spec, "symbol", "left")
    vol = F.when(
        F.col("volume_min").isNull(), F.lit(0.0)
    ).otherwise(
        normalize_volume(F.col("volume"), F.col("volume_min"), F.col("volume_max"), F.col("volume_step"))
    )
    return joined.select("request_id", vol.alias("volume"))


def order_margin(
    requests: DataFrame,
    symbols: DataFrame,
    ticks: DataFrame,
    accounts: DataFrame,
    model: MarginModel = linear_margin,
    state: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Margin needed by each request at its symbol's current quote.

    Checks in order, the first failure naming ``error``: volume finite and
    positive, side BUY or SELL, a quote, a spec, leverage above 0, and a finite
    positive result. Output: request_id, margin, error.
    """
    req = clean_requests(requests)
    specs, latest = state or market_state(symbols, ticks)
    spec = specs.select("symbol", "trade_contract_size", F.lit(True).alias("__spec"))
    quotes = latest.select("symbol", "bid", "ask", F.lit(True).alias("__quote"))
    acc = accounts.select("login", "leverage")
    j = req.join(spec, "symbol", "left").join(quotes, "symbol", "left").join(acc, "login", "left")
    side = F.col("order_side")
    price = F.when(side == "BUY", F.col("ask")).when(side == "SELL", F.col("bid"))
    m = valid_margin(model(F.col("volume"), price, F.col("trade_contract_size"), F.col("leverage")))
    error = (
        F.when(~(is_finite(F.col("volume")) & (F.col("volume") > 0)), F.lit("invalid_volume"))
        .when(~F.coalesce(side.isin(*SIDES), F.lit(False)), F.lit("invalid_side"))
        .when(F.col("__quote").isNull(), F.lit("no_quote"))
        .when(F.col("__spec").isNull(), F.lit("no_spec"))
        .when(~F.coalesce(F.col("leverage") > 0, F.lit(False)), F.lit("no_leverage"))
        .when(m.isNull(), F.lit("invalid_margin"))
    )
    return j.select("request_id", F.when(error.isNull(), m).alias("margin"), error.alias("error"))


#: Groups that instruments are dealt to; each account meets them group by group.
INSTRUMENT_GROUPS = 64


def _with_instruments(accounts: DataFrame, per_symbol: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Every account with every instrument (struct ``i``), as an equi-join on hash groups.

    All pairs are the result asked for. The groups spread them over tasks however few
    files the accounts come from, and however many instruments there are.
    """
    groups = F.sequence(F.lit(0), F.lit(INSTRUMENT_GROUPS - 1))
    dealt = per_symbol.select(F.struct(*fields).alias("i"), F.pmod(F.hash("symbol"), F.lit(INSTRUMENT_GROUPS)).alias("__group"))
    return accounts.withColumn("__group", F.explode(groups)).join(dealt, "__group").drop("__group")


def minimum_margins(
    accounts: DataFrame,
    symbols: DataFrame,
    ticks: DataFrame,
    model: MarginModel = linear_margin,
) -> DataFrame:
    """Buy and sell margin of one minimum lot for every account and priced instrument."""
    mkt = market_table(symbols, ticks).where(F.col("bid").isNotNull())
    fields = ["symbol", "volume_min", "trade_contract_size", "bid", "ask"]
    rows = _with_instruments(accounts.select("login", "currency", "leverage"), mkt, fields)
    lev = F.col("leverage")
    return rows.select(
        "login",
        F.col("i.symbol").alias("symbol"),
        F.col("currency").alias("account_currency"),
        F.col("i.volume_min").alias("volume_min"),
        model(F.col("i.volume_min"), F.col("i.ask"), F.col("i.trade_contract_size"), lev).alias("buy_margin"),
        model(F.col("i.volume_min"), F.col("i.bid"), F.col("i.trade_contract_size"), lev).alias("sell_margin"),
    )


def priced_position_groups(
    positions: DataFrame,
    symbols: DataFrame,
    ticks: DataFrame,
    accounts: DataFrame,
    model: MarginModel = linear_margin,
    state: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Open volume summed per (login, symbol, side) **before** pricing, then priced.

    Summing first matters for non-linear (tiered) margin. ``margin`` is NULL when
    the group lacks a quote, a spec or a positive leverage, or the model gives a
    non-finite or non-positive value.
    """
    groups = valid_positions(positions).groupBy("login", "symbol", "type").agg(
        F.sum("volume").alias("volume")
    )
    mkt = market_table(symbols, ticks, state).select("symbol", "trade_contract_size", "bid", "ask")
    j = groups.join(mkt, "symbol", "left").join(accounts.select("login", "leverage"), "login", "left")
    price = F.when(F.col("type") == 0, F.col("ask")).otherwise(F.col("bid"))
    m = valid_margin(model(F.col("volume"), price, F.col("trade_contract_size"), F.col("leverage")))
    return j.withColumn("margin", m)


def positions_margin(
    positions: DataFrame,
    accounts: DataFrame,
    symbols: DataFrame,
    ticks: DataFrame,
    model: MarginModel = linear_margin,
) -> DataFrame:
    """Per account, the margin of its open positions; 0 without positions.

    NULL when any (symbol, side) group cannot be priced. No hedge offset.
    """
    g = priced_position_groups(positions, symbols, ticks, accounts, model)
    per_login = g.groupBy("login").agg(
        F.when(F.count_if(F.col("margin").isNull()) > 0, F.lit(None).cast("double"))
        .otherwise(F.sum("margin")).alias("__m")
    )
    return _margin_total(accounts, per_login)


def _margin_total(accounts: DataFrame, per_login: DataFrame) -> DataFrame:
    """Every account's total: 0 without positions, else the (possibly NULL) sum."""
    flagged = per_login.withColumn("__has", F.lit(True))
    j = accounts.select("login").join(flagged, "login", "left")
    return j.select(
        "login",
        F.when(F.col("__has").isNull(), F.lit(0.0)).otherwise(F.col("__m")).alias("margin"),
    )


def margin_by_symbol(
    positions: DataFrame,
    accounts: DataFrame,
    symbols: DataFrame,
    ticks: DataFrame,
    model: MarginModel = linear_margin,
    state: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Per (login, symbol) with positions: buy-side plus sell-side margin.

    A side that cannot be priced drops the whole symbol: margin NULL, failed true.
    """
    g = priced_position_groups(positions, symbols, ticks, accounts, model, state)
    return g.groupBy("login", "symbol").agg(
        (F.count_if(F.col("margin").isNull()) > 0).alias("failed"),
        F.sum("margin").alias("__sum"),
    ).select(
        "login", "symbol",
        F.when(~F.col("failed"), F.col("__sum")).alias("margin"),
        "failed",
    )


def _requests_with_candidate(
    requests: DataFrame,
    symbols: DataFrame,
    ticks: DataFrame,
    accounts: DataFrame,
    model: MarginModel,
    state: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    cand = order_margin(requests, symbols, ticks, accounts, model, state).select(
        "request_id", F.col("margin").alias("candidate")
    )
    req = clean_requests(requests)
    acc = accounts.select("login", "equity", F.col("margin").alias("account_margin"))
    return req.join(cand, "request_id", "left").join(acc, "login", "left")


def new_position_margin_ratio(
    requests: DataFrame, accounts: DataFrame, symbols: DataFrame, ticks: DataFrame,
    model: MarginModel = linear_margin,
) -> DataFrame:
    """Lenient projected ratio: (account margin or 0 + candidate or 0) / equity."""
    j = _requests_with_candidate(requests, symbols, ticks, accounts, model)
    total = F.coalesce(F.col("account_margin"), F.lit(0.0)) + F.coalesce(F.col("candidate"), F.lit(0.0))
    return j.select("request_id", F.when(F.col("equity") > 0, total / F.col("equity")).alias("ratio"))


def account_margin_ratio(
    requests: DataFrame, accounts: DataFrame, symbols: DataFrame, ticks: DataFrame,
    model: MarginModel = linear_margin,
) -> DataFrame:
    """Strict projected ratio for each request.

    NULL unless equity > 0 and the account margin is finite and >= 0. The
    candidate margin is added only when symbol, side and a positive volume are
    all given; a candidate that then cannot be priced makes the ratio NULL.
    """
    j = _requests_with_candidate(requests, symbols, ticks, accounts, model)
    vol = F.col("volume")
    wants = not_empty("symbol") & F.col("order_side").isNotNull() & vol.isNotNull() & ~F.isnan(vol) & (vol > 0)
    ok_account = is_finite("account_margin") & (F.col("account_margin") >= 0) & (F.col("equity") > 0)
    ratio = (
        F.when(~F.coalesce(ok_account, F.lit(False)), F.lit(None).cast("double"))
        .when(wants, (F.col("account_margin") + F.col("candidate")) / F.col("equity"))
        .otherwise(F.col("account_margin") / F.col("equity"))
    )
    return j.select("request_id", ratio.alias("ratio"))


def symbol_margin_ratio(
    requests: DataFrame, positions: DataFrame, accounts: DataFrame, symbols: DataFrame,
    ticks: DataFrame, model: MarginModel = linear_margin,
) -> DataFrame:
    """(The symbol's open-position margin, 0 without positions, + candidate) / equity."""
    state = market_state(symbols, ticks)
    j = _requests_with_candidate(requests, symbols, ticks, accounts, model, state)
    mbs = margin_by_symbol(positions, accounts, symbols, ticks, model, state).select(
        "login", "symbol", F.col("margin").alias("__pm"), F.lit(True).alias("__has")
    )
    j = j.join(mbs, ["login", "symbol"], "left")
    pm = F.when(F.col("__has").isNull(), F.lit(0.0)).otherwise(F.col("__pm"))
    ratio = F.when(F.col("equity") > 0, (pm + F.col("candidate")) / F.col("equity"))
    return j.select("request_id", ratio.alias("ratio"))


def group_margin_ratio(
    requests: DataFrame, positions: DataFrame, accounts: DataFrame, symbols: DataFrame,
    ticks: DataFrame, group: Sequence[str], mode: str = "add",
    model: MarginModel = linear_margin,
) -> DataFrame:
    """Margin ratio of a symbol group per request's account, with the request as candidate.

    ``total`` sums the group's per-symbol margins of the login, skipping failed
    symbols. A candidate in the group (with a margin) is added; in
    ``replace_symbol`` mode its symbol's current margin is first removed, floored
    at 0. ``ratio = total / equity``, NULL unless equity > 0.
    """
    if mode not in ("add", "replace_symbol"):
        raise ValueError(f"mode must be add or replace_symbol, not {mode!r}")
    state = market_state(symbols, ticks)
    mbs = margin_by_symbol(positions, accounts, symbols, ticks, model, state).where(
        F.col("symbol").isin(list(group))
    )
    totals = mbs.groupBy("login").agg(F.sum(F.coalesce(F.col("margin"), F.lit(0.0))).alias("__total"))
    own = mbs.select("login", "symbol", F.coalesce(F.col("margin"), F.lit(0.0)).alias("__own"))
    j = (
        _requests_with_candidate(requests, symbols, ticks, accounts, model, state)
        .join(totals, "login", "left")
        .join(own, ["login", "symbol"], "left")
    )
    total = F.coalesce(F.col("__total"), F.lit(0.0))
    own_m = F.coalesce(F.col("__own"), F.lit(0.0))
    applies = F.col("symbol").isin(list(group)) & F.col("candidate").isNotNull()
    base = F.greatest(total - own_m, F.lit(0.0)) if mode == "replace_symbol" else total
    projected = F.when(applies, base + F.col("candidate")).otherwise(total)
    return j.select("request_id", F.when(F.col("equity") > 0, projected / F.col("equity")).alias("ratio"))


def margin_and_volume(
    accounts: DataFrame,
    symbols: DataFrame,
    ticks: DataFrame,
    unit_margin_ratio: float,
    preserved_margin_ratio: float,
    model: MarginModel = linear_margin,
) -> DataFrame:
    """Per account the sizing budget, and per instrument the buy and sell volumes it affords.

    ``available = max(margin_free, 0) * (1 - preserved)`` and
    ``trade = available * unit``; volumes come from the lot search with budget
    ``trade``, or one minimum lot if ``available`` covers it when ``unit = 0``.
    """
    for name, r in (("unit_margin_ratio", unit_margin_ratio), ("preserved_margin_ratio", preserved_margin_ratio)):
        if not 0 <= r <= 1:
            raise ValueError(f"{name} must lie in [0, 1]")
    mkt = market_table(symbols, ticks).where(
        F.col("bid").isNotNull() & F.col("volume_min").isNotNull()
    )
    fields = ["symbol", "volume_min", "volume_max", "volume_step", "trade_contract_size", "bid", "ask"]
    available = F.greatest(F.coalesce(F.col("margin_free"), F.lit(0.0)), F.lit(0.0)) * (1.0 - preserved_margin_ratio)
    rows = _with_instruments(accounts.select("login", "leverage", available.alias("available")), mkt, fields)
    rows = rows.withColumn("trade", F.col("available") * F.lit(unit_margin_ratio))

    def size(price: Column) -> Column:
        args = (F.col("i.trade_contract_size"), F.col("leverage"))
        if unit_margin_ratio == 0:
            return min_volume_if_affordable(F.col("available"), price, *args, F.col("i.volume_min"), model)
        return volume_by_margin(
            F.col("trade"), price, *args, F.col("i.volume_min"), F.col("i.volume_max"),
            F.col("i.volume_step"), model,
        )

    return rows.select(
        "login", F.col("i.symbol").alias("symbol"), "available", "trade",
        *(F.coalesce(size(F.col(f"i.{price}")), F.lit(0.0)).alias(f"{side}_volume") for side, price in (("buy", "ask"), ("sell", "bid"))),
    )


def volume_by_margin_table(
    accounts: DataFrame, symbols: DataFrame, ticks: DataFrame, model: MarginModel = linear_margin
) -> DataFrame:
    """Largest tradable volume per account, instrument and side whose margin fits the free margin.

    It is 0 where no volume fits or the lot limits are missing.
    """
    mkt = market_table(symbols, ticks).where(F.col("bid").isNotNull())
    fields = ["symbol", "volume_min", "volume_max", "volume_step", "trade_contract_size", "bid", "ask"]
    budget = F.greatest(F.coalesce(F.col("margin_free"), F.lit(0.0)), F.lit(0.0))
    sides = F.array(F.lit("BUY"), F.lit("SELL"))
    rows = _with_instruments(accounts.select("login", "leverage", budget.alias("budget")), mkt, fields)
    rows = rows.select("*", F.explode(sides).alias("side"))
    price = F.when(F.col("side") == "BUY", F.col("i.ask")).otherwise(F.col("i.bid"))
    vol = volume_by_margin(
        F.col("budget"), price, F.col("i.trade_contract_size"), F.col("leverage"),
        F.col("i.volume_min"), F.col("i.volume_max"), F.col("i.volume_step"), model,
    )
    return rows.select("login", F.col("i.symbol").alias("symbol"), "side", F.coalesce(vol, F.lit(0.0)).alias("volume"))


def order_limits(
    symbols: DataFrame,
    ticks: DataFrame,
    stop_loss_ratio: float,
    take_profit_ratio: float,
    state: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Entry, stop-loss and take-profit prices for a long and a short order per instrument.

    Long enters at the ask, short at the bid. Levels are rounded half-to-even to
    the symbol's digits (8 when unknown; 0 means 0). A ratio of 0 omits that
    level. ``error`` is ``stops_level`` when a level lies closer to the entry
    than ``trade_stops_level * point``.
    """
    for name, r in (("stop_loss_ratio", stop_loss_ratio), ("take_profit_ratio", take_profit_ratio)):
        if not 0 <= r < 1:
            raise ValueError(f"{name} must lie in [0, 1)")
    mkt = market_table(symbols, ticks, state).where(F.col("bid").isNotNull())
    d = F.coalesce(F.col("digits"), F.lit(8))
    sides = F.array(F.lit("long"), F.lit("short"))
    rows = mkt.select("*", F.explode(sides).alias("side"))
    long_ = F.col("side") == "long"
    entry_raw = F.when(long_, F.col("ask")).otherwise(F.col("bid"))
    sl_raw = F.when(long_, entry_raw * (1 - stop_loss_ratio)).otherwise(entry_raw * (1 + stop_loss_ratio))
    tp_raw = F.when(long_, entry_raw * (1 + take_profit_ratio)).otherwise(entry_raw * (1 - take_profit_ratio))
    entry = round_half_even(entry_raw, d)
    sl = round_half_even(sl_raw, d) if stop_loss_ratio > 0 else F.lit(None).cast("double")
    tp = round_half_even(tp_raw, d) if take_profit_ratio > 0 else F.lit(None).cast("double")
    min_dist = F.coalesce(F.col("trade_stops_level"), F.lit(0)) * F.coalesce(F.col("point"), F.lit(0.0))
    too_close = F.coalesce(F.abs(entry - sl) < min_dist, F.lit(False)) | F.coalesce(
        F.abs(tp - entry) < min_dist, F.lit(False)
    )
    return rows.select(
        "symbol", "side", entry.alias("entry"), sl.alias("sl"), tp.alias("tp"),
        F.when(too_close, F.lit("stops_level")).alias("error"),
    )


def trailing_stops(
    positions: DataFrame, symbols: DataFrame, ticks: DataFrame, ratio: float
) -> DataFrame:
    """New trailing stop-loss levels where they improve on the current stop.

    Buys trail the bid from below (``bid * (1 - ratio)``), sells the ask from
    above (``ask * (1 + ratio)``), rounded half-to-even to the symbol's digits
    (0 means 0 decimals). A level is emitted when the position has no stop (0)
    or the new level is strictly better.
    """
    mkt = market_table(symbols, ticks).where(F.col("bid").isNotNull() & F.col("digits").isNotNull())
    pos = positions.where(F.col("type").isin(0, 1) & F.col("ticket").isNotNull())
    j = pos.join(mkt.select("symbol", "bid", "ask", "digits"), "symbol")
    buy = F.col("type") == 0
    new_sl = round_half_even(
        F.when(buy, F.col("bid") * (1 - ratio)).otherwise(F.col("ask") * (1 + ratio)), F.col("digits")
    )
    old = F.col("sl")
    no_stop = F.coalesce(old == 0, F.lit(True))
    better = F.when(buy, new_sl > old).otherwise(new_sl < old)
    return j.withColumn("new_sl", new_sl).where(no_stop | F.coalesce(better, F.lit(False))).select(
        "ticket", "login", "symbol", old.alias("old_sl"), "new_sl", "tp"
    )


def position_side(positions: DataFrame) -> DataFrame:
    """Whether each account is only long, only short or neither in each symbol; never netted."""
    p = valid_positions(positions)
    agg = p.groupBy("login", "symbol").agg(
        F.sum(F.when(F.col("type") == 0, F.col("volume")).otherwise(F.lit(0.0))).alias("buy_volume"),
        F.sum(F.when(F.col("type") == 1, F.col("volume")).otherwise(F.lit(0.0))).alias("sell_volume"),
    )
    side = (
        F.when((F.col("buy_volume") > 0) & (F.col("sell_volume") <= 0), F.lit("long"))
        .when((F.col("sell_volume") > 0) & (F.col("buy_volume") <= 0), F.lit("short"))
    )
    return agg.withColumn("side", side)


def account_trade_plan(
    positions: DataFrame,
    accounts: DataFrame,
    symbols: DataFrame,
    ticks: DataFrame,
    preserved_margin_ratio: float,
    unit_margin_ratio: float,
    stop_loss_ratio: float,
    take_profit_ratio: float,
    model: MarginModel = linear_margin,
) -> DataFrame:
    """What each account could trade in the symbols it holds, and protective prices for the side held.

    One row for each account and symbol with valid positions, and only those are sized.
    ``available`` and ``budget`` come from the free margin as in :func:`margin_and_volume`,
    prices from :func:`order_limits`. Without an account, a quote or a spec the volumes
    are NULL; prices are NULL too where the side is mixed.
    """
    free = F.greatest(F.coalesce("margin_free", F.lit(0.0)), F.lit(0.0))
    available = free * (1.0 - preserved_margin_ratio)
    funds = accounts.select("login", "leverage", available.alias("available"), (available * unit_margin_ratio).alias("budget"))
    state = market_state(symbols, ticks)
    market = market_table(symbols, ticks, state).where(F.col("bid").isNotNull())
    market = market.select("symbol", "volume_min", "volume_max", "volume_step", "trade_contract_size", "bid", "ask")
    limits = order_limits(symbols, ticks, stop_loss_ratio, take_profit_ratio, state)
    limits = limits.select("symbol", "side", "entry", F.col("sl").alias("stop_loss"), F.col("tp").alias("take_profit"), "error")
    held = position_side(positions).select("login", "symbol", "side")
    rows = held.join(funds, "login", "left").join(market, "symbol", "left").join(limits, ["symbol", "side"], "left")

    def volume(price: str) -> Column:
        found = volume_by_margin(F.col("budget"), F.col(price), F.col("trade_contract_size"), F.col("leverage"), F.col("volume_min"), F.col("volume_max"), F.col("volume_step"), model)
        return F.when(F.col("budget").isNotNull() & F.col(price).isNotNull(), F.coalesce(found, F.lit(0.0)))

    return rows.select(
        "login", "symbol", "side", "available", "budget", volume("ask").alias("buy_volume"), volume("bid").alias("sell_volume"),
        "entry", "stop_loss", "take_profit", "error",
    )


def account_risk_report(
    accounts: DataFrame,
    positions: DataFrame,
    deals: DataFrame,
    symbols: DataFrame,
    ticks: DataFrame,
    model: MarginModel = linear_margin,
) -> DataFrame:
    """Per account: equity, open-position margin and its ratio, gross open volume,
    realised profit of closing trade deals (last arrival per ticket) and open symbols.
    """
    from marketlake.operators.reports import latest_deals

    margin = positions_margin(positions, accounts, symbols, ticks, model)
    open_ = valid_positions(positions).groupBy("login").agg(
        F.sum("volume").alias("open_volume"), F.count_distinct("symbol").alias("symbols_open")
    )
    closing = latest_deals(deals)
    closing = closing.where(F.col("type").isin(0, 1) & F.col("entry").isin(1, 2, 3))
    realised = closing.groupBy("login").agg(F.sum("profit").alias("realised"))
    j = (
        accounts.select("login", "equity")
        .join(margin, "login", "left")
        .join(open_, "login", "left")
        .join(realised, "login", "left")
    )
    return j.select(
        "login",
        "equity",
        "margin",
        F.when(F.col("equity") > 0, F.col("margin") / F.col("equity")).alias("margin_ratio"),
        F.coalesce(F.col("open_volume"), F.lit(0.0)).alias("open_volume"),
        F.coalesce(F.col("realised"), F.lit(0.0)).alias("realised"),
        F.coalesce(F.col("symbols_open"), F.lit(0)).cast("bigint").alias("symbols_open"),
    )
