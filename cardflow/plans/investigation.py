"""Fraud investigation jobs: shared points of purchase, fraud rings, cloned
cards and cards that a thief tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.money import round_money
from cardflow.functions.transactions import ntz_floor_hour
from cardflow.operators.graph import card_merchant_components
from cardflow.operators.joins import join_spread
from cardflow.operators.silver import routed_rows, with_event_time, with_times
from cardflow.plans.common import bronze_fraud, bronze_routed, feed_silver
from cardflow.plans.feed import card_amount_outliers
from cardflow.plans.volume import volume_spikes

HOUR = 3600
DAY = 24 * HOUR


def common_point_of_purchase(spark: SparkSession, root: str, days: int = 30,
                             min_cards: int = 3) -> DataFrame:
    """Merchants where at least ``min_cards`` fraud cards shopped (safe rows)
    in the ``days`` before their first fraud."""
    routed = bronze_routed(spark, root, timed=True).where(
        F.col("User").isNotNull() & F.col("Card").isNotNull() & F.col("event_time").isNotNull()
    )
    first = routed.where(F.col("is_fraud") == "Yes").groupBy("User", "Card").agg(
        F.min("event_time").alias("first_fraud")
    )
    visits = routed.where((F.col("is_fraud") == "No") & F.col("merchant_name").isNotNull()).select(
        "User", "Card", "merchant_name", "event_time"
    )
    window = join_spread(visits, first, ["User", "Card"], ["merchant_name", "event_time"]).where(
        (F.col("event_time") >= F.col("first_fraud") - F.make_interval(days=F.lit(days)))
        & (F.col("event_time") < F.col("first_fraud"))
    )
    per = window.select("merchant_name", "User", "Card").distinct().groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("fraud_cards")
    )
    return per.where(F.col("fraud_cards") >= min_cards)


def fraud_card_merchant_components(spark: SparkSession, root: str) -> DataFrame:
    """Cards linked through merchants where they had fraud, grouped into
    connected components (candidate fraud rings)."""
    fraud = bronze_fraud(spark, root).where(
        F.col("User").isNotNull() & F.col("Card").isNotNull() & F.col("merchant_name").isNotNull()
    )
    return card_merchant_components(fraud.select("User", "Card", "merchant_name"),
                                    ["User", "Card"], "merchant_name")


def _card_feed(spark: SparkSession, root: str, field: str) -> DataFrame:
    """Routed feed messages of a known card and time, with one more silver
    field; ``at`` is the transaction time in seconds."""
    fields = ("User", "Card", "Year", "Month", "Day", "Time", "is_fraud", field)
    feed = with_times(routed_rows(feed_silver(spark, root, fields=fields))).where(
        F.col("User").isNotNull() & F.col("Card").isNotNull() & F.col("event_time").isNotNull())
    return feed.select("msg_id", "User", "Card", "event_time", field, "is_fraud", F.unix_seconds("event_ts").alias("at"))


def _looking_back(moments: DataFrame, seconds: int) -> DataFrame:
    """Place each row in its own period of ``seconds`` and in the one after.

    A window over one card and ``period`` then holds all that lies up to
    ``seconds`` before the period's own rows (``own = period``), and no
    card's whole history is sorted in one task.
    """
    own = F.floor(F.col("at") / seconds)
    return moments.withColumn("own", own).withColumn("period", F.explode(F.array("own", F.col("own") + 1)))


def card_state_jumps(spark: SparkSession, root: str) -> DataFrame:
    """In-person transactions of a card that was used in other states or
    countries in the same minute or up to an hour before: a sign of a clone.

    Only distinct states per card and minute are compared, so a busy card
    costs no more than the minutes of its periods.
    """
    feed = _card_feed(spark, root, "merchant_state").where(F.col("merchant_state") != "")
    keys = ["User", "Card", "at", "merchant_state"]
    recent = Window.partitionBy("User", "Card", "period").orderBy("at").rangeBetween(-HOUR, 0)
    seen = _looking_back(feed.select(*keys).distinct(), HOUR).withColumn("states", F.collect_set("merchant_state").over(recent))
    jumps = seen.where("own = period and size(states) > 1").select(*keys, (F.size("states") - 1).cast("long").alias("other_states"))
    return feed.join(jumps, keys).select("msg_id", "User", "Card", "event_time", "merchant_state", "other_states", "is_fraud")


def card_testing_purchases(spark: SparkSession, root: str, test_usd: float = 5.0, large_usd: float = 200.0,
                           min_tests: int = 2) -> DataFrame:
    """Purchases of at least ``large_usd`` that follow ``min_tests`` or more
    purchases of at most ``test_usd`` on the same card within 24 hours, as
    when a thief tries out a stolen card.

    Test purchases are counted per card and minute before any are compared.
    """
    feed = _card_feed(spark, root, "Amount_USD")
    keys = ["User", "Card", "at"]
    is_test, is_large = F.col("Amount_USD").between(0, test_usd) & (F.col("Amount_USD") != 0), F.col("Amount_USD") >= large_usd
    minutes = feed.where(is_test | is_large).groupBy(*keys).agg(
        F.count_if(is_test).alias("tests"), F.count_if(is_large).alias("large"))
    before = Window.partitionBy("User", "Card", "period").orderBy("at").rangeBetween(-DAY, -1)
    counted = _looking_back(minutes, DAY).withColumn("test_purchases", F.sum("tests").over(before))
    found = counted.where((F.col("own") == F.col("period")) & (F.col("large") > 0) & (F.col("test_purchases") >= min_tests))
    return feed.where(is_large).join(found.select(*keys, "test_purchases"), keys).select(
        "msg_id", "User", "Card", "event_time", "Amount_USD", "test_purchases", "is_fraud")


def card_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known of a card when each of its transactions arrived: earlier
    transactions in all and within 24 hours, time since the last one, money
    spent, and whether the merchant was known.  Later arrivals change no row,
    so a model trained on these features never looks ahead.

    Every row enters its card's history when it arrives and leaves the 24-hour
    count a day later, so both counts are running totals.  They run within one
    card and day and start from the totals of the days before; a merchant's first
    visit is looked up by day as well.  The tables of days can be nearly as long as
    the feed, whatever size is estimated for them, so they are merged, not broadcast.
    """
    fields = ("User", "Card", "merchant_name", "Amount_USD", "is_fraud")
    feed = routed_rows(feed_silver(spark, root, keep=("msg_id", "enqueued_at"), fields=fields)).where(
        F.col("User").isNotNull() & F.col("Card").isNotNull())
    rows = feed.select("msg_id", "User", "Card", "is_fraud", "merchant_name", round_money(F.col("Amount_USD")).alias("usd"),
                       F.unix_micros("enqueued_at").alias("at"))

    day = DAY * 1_000_000
    merchant = ("User", "Card", "merchant_name")
    visits = rows.where(F.col("merchant_name").isNotNull()).groupBy(*merchant, F.floor(F.col("at") / day).alias("day")).agg(
        F.min("at").alias("first_at")).withColumn("first_at", F.min("first_at").over(Window.partitionBy(*merchant)))

    payload = ("msg_id", "is_fraud", "merchant_name", "usd")
    events = rows.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("arrives")).select(
        "User", "Card", "arrives", F.when(F.col("arrives"), F.col("at")).otherwise(F.col("at") + day).alias("time"),
        *(F.when(F.col("arrives"), F.col(c)).alias(c) for c in payload)).withColumn("day", F.floor(F.col("time") / day))
    totals = {"came": F.count_if("arrives"), "left": F.count_if(~F.col("arrives")), "spent": F.sum("usd"),
              "latest": F.max(F.when(F.col("arrives"), F.col("time")))}
    days = events.groupBy("User", "Card", "day").agg(*(total.alias(name) for name, total in totals.items()))
    before = Window.partitionBy("User", "Card").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    merged = {"came": F.sum, "left": F.sum, "spent": F.sum, "latest": F.max}
    days = days.select("User", "Card", "day", *(merge(name).over(before).alias(f"{name}_before") for name, merge in merged.items()))
    earlier = Window.partitionBy("User", "Card", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    running = events.select("*", *(total.over(earlier).alias(name) for name, total in totals.items())).where("arrives")
    found = running.join(days.hint("merge"), ["User", "Card", "day"]).join(visits.hint("merge"), [*merchant, "day"], "left")

    def both(name: str):
        return F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"{name}_before"), F.lit(0))

    return found.select(
        "msg_id", "User", "Card", "is_fraud", both("came").alias("prior_txns"), (both("came") - both("left")).alias("prior_txns_24h"),
        ((F.col("time") - F.coalesce("latest", "latest_before")) / 1e6).alias("seconds_since_prev"),
        F.when(F.coalesce("spent", "spent_before").isNotNull(), both("spent")).cast("double").alias("prior_usd"),
        (F.col("first_at") < F.col("time")).alias("known_merchant"))


def fraud_rule_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """How many messages each fraud rule flags, and how many of those are fraud, to
    decide which rules deserve a reviewer's time; 'any' is all rules together.

    One aggregation per message over the flags of all rules counts everything, so
    a message that several rules flag is counted once for each and once for 'any'.
    """
    feed = feed_silver(spark, root, fields=("Year", "Month", "Day", "Time", "merchant_name", "is_fraud"))
    timed = with_event_time(routed_rows(feed))
    spikes = volume_spikes(timed).select("merchant_name", "hour_start")
    busy = join_spread(timed.withColumn("hour_start", ntz_floor_hour(F.col("event_time"))), spikes, ["merchant_name", "hour_start"], ["msg_id"])
    rules = {"card_state_jumps": card_state_jumps(spark, root), "card_testing_purchases": card_testing_purchases(spark, root),
             "card_amount_outliers": card_amount_outliers(spark, root), "merchant_volume_spikes": busy}
    flags = feed.where("is_fraud = 'Yes'").select("msg_id", F.lit("fraud").alias("rule"))
    for rule, flagged in rules.items():
        flags = flags.union(flagged.select("msg_id", F.lit(rule)))
    has = {rule: F.max(F.col("rule") == rule) for rule in ("fraud", *rules)}
    messages = flags.groupBy("msg_id").agg(*(found.alias(rule) for rule, found in has.items()))
    messages = messages.withColumn("any", F.greatest(*rules))
    names = [*rules, "any"]
    counts = messages.agg(F.count_if("fraud").alias("frauds"), *(F.struct(
        F.lit(n).alias("rule"), F.count_if(n).alias("flagged"), F.count_if(F.col(n) & F.col("fraud")).alias("flagged_fraud")).alias(n) for n in names))
    rows = counts.select("frauds", F.inline(F.array(*names)))

    def share(of: str):
        return F.when(F.col(of) > 0, F.col("flagged_fraud") / F.col(of))

    return rows.select("rule", "flagged", "flagged_fraud", share("flagged").alias("precision"), share("frauds").alias("recall"))
