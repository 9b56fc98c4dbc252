"""Ad attribution: impressions joined to clicks by ad id and a time bound.

A click is attributed to an impression of the same ad when it happens at
most ``within`` after it, both bounds inclusive.  All joins run through the
bucketed range join, so a busy ad or campaign never lands on one task, and
the per-campaign rollups aggregate partially before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.functions.columns import bucket_of, micros, seconds_between, window_columns
from spendflow.operators.asof_join import DAY_US
from spendflow.operators.interval_join import key_join, range_join
from spendflow.operators.ordered_scan import prior_max
from spendflow.operators.rows import as_events

ONE_MINUTE_US = 60_000_000


def shape_impressions(impressions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Impressions as (impressionAdId, impressionTime) plus ``keep`` columns."""
    return as_events(impressions, "adId", "impressionTime", "impression", keep)


def shape_clicks(clicks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clicks as (clickAdId, clickTime) plus ``keep`` columns."""
    return as_events(clicks, "adId", "clickTime", "click", keep)


def ad_key_join(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every (impression, click) pair on the same non-NULL ad id, at any time."""
    imp = impressions.select("adId", "impressionTime")
    clk = clicks.select("adId", "clickTime")
    return key_join(imp, clk, "adId").select("adId", "impressionTime", "clickTime")


def attribute(shaped_impressions: DataFrame, shaped_clicks: DataFrame,
              within_us: int = ONE_MINUTE_US, how: str = "inner") -> DataFrame:
    """Shaped impressions with each shaped click of the same ad inside
    [impressionTime, impressionTime + within]; ``how='left_outer'`` keeps
    unclicked impressions with NULL click columns."""
    return range_join(shaped_impressions, shaped_clicks, "impressionAdId", "clickAdId",
                      "impressionTime", "clickTime", 0, within_us, how)


def interval_join(impressions: DataFrame, clicks: DataFrame,
                  within_us: int = ONE_MINUTE_US, how: str = "inner") -> DataFrame:
    """``attribute`` on raw tables, with the four output columns."""
    out = attribute(shape_impressions(impressions), shape_clicks(clicks), within_us, how)
    return out.select("impressionAdId", "impressionTime", "clickAdId", "clickTime")


def unclicked_impressions(impressions: DataFrame, clicks: DataFrame,
                          within_us: int = ONE_MINUTE_US) -> DataFrame:
    """Impression rows no click of the same ad follows within the bound."""
    imp = shape_impressions(impressions, keep=("campaignId",))
    out = attribute(imp, shape_clicks(clicks), within_us, "left_anti")
    return out.select(F.col("impressionAdId").alias("adId"), "impressionTime", "campaignId")


def unattributed_clicks(impressions: DataFrame, clicks: DataFrame,
                        within_us: int = ONE_MINUTE_US) -> DataFrame:
    """Click rows no impression of the same ad explains within the bound."""
    clk = shape_clicks(clicks, keep=("receivedAt",))
    imp = shape_impressions(impressions)
    out = range_join(clk, imp, "clickAdId", "impressionAdId", "clickTime",
                     "impressionTime", -within_us, 0, "left_anti")
    return out.select(F.col("clickAdId").alias("adId"), "clickTime", "receivedAt")


def distinct_impressions(impressions: DataFrame) -> DataFrame:
    """Distinct (adId, impressionTime, campaignId) with a non-NULL ad id."""
    return (impressions.where(F.col("adId").isNotNull())
            .select("adId", "impressionTime", "campaignId").distinct())


def hourly_click_through(impressions: DataFrame, clicks: DataFrame,
                         duration: str = "1 hour",
                         within_us: int = ONE_MINUTE_US) -> DataFrame:
    """Per campaign and window of impression time: distinct impressions, those
    with at least one click within the bound, and their ratio."""
    imp = shape_impressions(impressions.where(F.col("adId").isNotNull()), keep=("campaignId",))
    pairs = attribute(imp, shape_clicks(clicks), within_us, "left_outer")
    # Repeated log rows and further clicks collapse into one row per impression.
    distinct = pairs.groupBy("impressionAdId", "impressionTime", "campaignId").agg(
        F.max(F.col("clickTime").isNotNull().cast("int")).alias("__clicked"))
    agg = distinct.groupBy("campaignId", F.window("impressionTime", duration).alias("window")).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("__clicked").cast("long").alias("clicked_impressions"))
    return agg.select("campaignId", *window_columns("window"), "impressions",
                      "clicked_impressions",
                      (F.col("clicked_impressions") / F.col("impressions")).alias("click_through"))


def click_through_by_country(impressions: DataFrame, clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct impressions, those clicked within a minute, and their ratio per market country.

    Campaigns get their country after they have been counted. Those without
    one, and impressions without a campaign, form the row of the NULL country.
    """
    counts = hourly_click_through(impressions, clicks).groupBy("campaignId").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicked_impressions").alias("clicked_impressions"))
    return (counts.join(campaigns.select("campaignId", "marketCountry"), "campaignId", "left")
            .groupBy(F.col("marketCountry").alias("country"))
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicked_impressions").alias("clicked_impressions"))
            .withColumn("click_through", F.col("clicked_impressions") / F.col("impressions")))


def click_delay_by_campaign(impressions: DataFrame, clicks: DataFrame,
                            within_us: int = ONE_MINUTE_US) -> DataFrame:
    """Per campaign: distinct attributed (impression, click) pairs and the
    mean, population standard deviation and maximum of the delay in seconds."""
    imp = shape_impressions(distinct_impressions(impressions), keep=("campaignId",))
    clk = shape_clicks(clicks.where(F.col("adId").isNotNull())
                       .select("adId", "clickTime").distinct())
    pairs = attribute(imp, clk, within_us, "inner")
    delay = seconds_between("impressionTime", "clickTime")
    return pairs.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.stddev_pop(delay).alias("stddev_pop_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"))


def campaign_delivery(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct impressions of every campaign, booked or served, and how many fall in its flight.

    Impressions are first counted per campaign and UTC day, so the join with
    the bookings, and a busy campaign in it, is no larger than days times
    campaigns.  A missing end of a booked flight sets no bound.
    """
    day = F.date_from_unix_date(bucket_of(micros("impressionTime"), DAY_US).cast("int"))
    daily = distinct_impressions(impressions).groupBy("campaignId", day.alias("__day")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("impressionTime").alias("__first"), F.max("impressionTime").alias("__last"))
    booked = campaigns.select(F.col("campaignId").alias("__booked"), "campaignName", "marketCountry", "flightStart", "flightEnd")
    started = F.coalesce(F.col("__day") >= F.col("flightStart"), F.col("flightStart").isNull())
    ended = F.coalesce(F.col("__day") > F.col("flightEnd"), F.lit(False))
    in_flight = F.when(F.col("__booked").isNotNull() & started & ~ended, F.col("__n"))
    return (daily.join(booked, F.col("campaignId") == F.col("__booked"), "full_outer")
            .groupBy(F.coalesce("__booked", "campaignId").alias("campaignId"), "campaignName", "marketCountry", "flightStart", "flightEnd")
            .agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("impressions"),
                 F.coalesce(F.sum(in_flight), F.lit(0)).alias("impressions_in_flight"),
                 F.min("__first").alias("first_impression"), F.max("__last").alias("last_impression")))


def late_ad_events(impressions: DataFrame, clicks: DataFrame,
                   impression_allowance_us: int = 10_000_000,
                   click_allowance_us: int = 20_000_000) -> DataFrame:
    """Impression and click rows a watermark with these allowances may drop.

    Both logs go through one prefix scan grouped by stream, so they share
    one sampling pass and one set of shuffles."""
    events = (impressions.select(F.lit("impression").alias("stream"), "adId",
                                 F.col("impressionTime").alias("event_time"), "receivedAt")
              .unionByName(clicks.select(F.lit("click").alias("stream"), "adId",
                                         F.col("clickTime").alias("event_time"), "receivedAt")))
    scanned = prior_max(events, "receivedAt", "event_time", alias="__prior", group_col="stream")
    allowance = F.when(F.col("stream") == "impression", F.lit(impression_allowance_us)) \
                 .otherwise(F.lit(click_allowance_us))
    lateness = (micros("__prior") - allowance - micros("event_time")) / F.lit(1_000_000.0)
    return (scanned.where(F.col("__prior").isNotNull() & (lateness > 0))
            .select("stream", "adId", "event_time", "receivedAt",
                    lateness.alias("lateness_seconds")))
