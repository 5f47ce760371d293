"""Which marketing channels brought the users who signed up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.channels import referrer_channel
from dimforge.operators.experiments import normalized_event
from dimforge.plans import experiments
from dimforge.plans.webdata import logged_in_month_hits
from dimforge.sources.tables import read_table


def first_and_last_before(moments: DataFrame, touches: DataFrame, key: str, until: str, at: str, what: str) -> DataFrame:
    """For each row of ``moments``, the first and last of its key's ``touches`` that are not later than ``until``.

    An as-of join made of two aggregates: touches of one time are reduced to the smallest ``what`` first, which also spreads
    a busy key over tasks.  Adds ``first_<what>``, ``first_<at>``, ``last_<what>`` and ``last_<at>``, null without a touch.
    """
    single = touches.groupBy(key, at).agg(F.min(what).alias(what))
    within = moments.select(key, until).join(single, key).where(F.col(at) <= F.col(until))
    touch = F.struct(at, what)
    ends = within.groupBy(key).agg(F.min(touch).alias("_first"), F.max(touch).alias("_last"))
    picked = [F.col(f"_{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in (what, at)]
    return moments.join(ends, key, "left").select(*moments.columns, *picked)


def signup_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each signed-up user's first and last visit from outside the site before signing up, with their channels."""
    events = read_table(spark, root, "experiment_events", ["user_id", "event_name", "event_time"]).where(F.col("user_id").isNotNull())
    signups = events.where(normalized_event("event_name") == "signed_up").groupBy("user_id").agg(F.min("event_time").alias("signup_time"))
    hits = logged_in_month_hits(spark, root, ["user_id", "referrer"])
    touches = hits.select("user_id", F.col("event_ts").alias("touch_time"), referrer_channel("referrer").alias("channel")).where("channel <> 'Onsite'")
    return first_and_last_before(signups, touches, "user_id", "signup_time", "touch_time", "channel")


def price_in_cents(price: Column) -> Column:
    """Cents of a price such as 29.99; 0 for anything but digits with up to two decimals."""
    cents = (price.try_cast("decimal(18,2)") * 100).cast("long")
    return F.when(price.rlike(r"^[0-9]+(\.[0-9]{1,2})?\z"), F.coalesce(cents, F.lit(0))).otherwise(F.lit(0)).cast("long")


def channel_value(spark: SparkSession, root: str) -> DataFrame:
    """Users per channel that first brought them, how many came back in their second week, signed up and bought, and the revenue.

    Users count as settled if their second week lies within the month.  One aggregate per user holds the channel,
    the first day and a bitmap of active days, so a busy user's hits are reduced before they are shuffled.
    """
    hits = logged_in_month_hits(spark, root, ["user_id", "referrer"]).withColumn("channel", referrer_channel("referrer"))
    day = F.dayofmonth("event_date")
    users = hits.groupBy("user_id").agg(
        F.min(F.when(F.col("channel") != "Onsite", F.struct("event_ts", "channel")))["channel"].alias("channel"),
        F.min(day).alias("first_day"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), day)).alias("days"),
    )
    name = normalized_event("event_name")
    bought = name == "purchase"
    deeds = experiments.events(spark, root).where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.bool_or(name == "signed_up").alias("signed_up"),
        F.bool_or(bought).alias("bought"),
        F.sum(F.when(bought, price_in_cents(F.col("metadata")["price"]))).alias("cents"),
    )
    settled = F.col("first_day") <= 18
    second_week = F.call_function("shiftright", F.col("days"), F.col("first_day") + 7).bitwiseAND(F.lit(127)) != 0
    return users.join(deeds, "user_id", "left").groupBy(F.coalesce("channel", F.lit("Onsite")).alias("channel")).agg(
        F.count(F.lit(1)).alias("num_users"),
        F.count_if(settled).alias("settled_users"),
        F.count_if(settled & second_week).alias("returned_users"),
        F.count_if("signed_up").alias("signed_up_users"),
        F.count_if("bought").alias("buyers"),
        F.coalesce(F.sum("cents"), F.lit(0)).alias("revenue_cents"),
    )
