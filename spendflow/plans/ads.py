"""Ad attribution over the impression and click logs: shaping, sampling, key
joins, one-minute interval joins, unmatched rows, per-campaign click-through
and click delay, and the rows a watermark would drop as late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendflow.operators import attribution, rows
from spendflow.sources.tables import CLICK_SCHEMA, IMPRESSION_SCHEMA, read_table

IMPRESSIONS = "ad_impressions"
CLICKS = "ad_clicks"
IMPRESSION_COLUMNS = [f.name for f in IMPRESSION_SCHEMA.fields]
CLICK_COLUMNS = [f.name for f in CLICK_SCHEMA.fields]
CLICK_PROBABILITY = 0.10
KEY_OFFSET = 50


def impressions(spark: SparkSession, root: str) -> DataFrame:
    """The impression log."""
    return read_table(spark, root, IMPRESSIONS).select(*IMPRESSION_COLUMNS)


def clicks(spark: SparkSession, root: str) -> DataFrame:
    """The click log."""
    return read_table(spark, root, CLICKS).select(*CLICK_COLUMNS)


def impression_shape(spark: SparkSession, root: str) -> DataFrame:
    """Impressions shaped to (impressionAdId, impressionTime) for a join."""
    return attribution.shape_impressions(impressions(spark, root))


IMPRESSION_SHAPE_SQL = "SELECT adId AS impressionAdId, impressionTime FROM ad_impressions"


def click_sample(spark: SparkSession, root: str, seed: int | None = None) -> DataFrame:
    """Each click row kept independently with probability 0.10."""
    return rows.sample(clicks(spark, root), CLICK_PROBABILITY, seed=seed)


def click_key_offset(spark: SparkSession, root: str, n: int = KEY_OFFSET) -> DataFrame:
    """Clicks with the ad id shifted down by ``n``."""
    return rows.offset_key(clicks(spark, root), "adId", n)


CLICK_KEY_OFFSET_SQL = f"SELECT adId - {KEY_OFFSET} AS adId, clickTime, receivedAt FROM ad_clicks"


def click_key_filter(spark: SparkSession, root: str, predicate: str = "adId > 0") -> DataFrame:
    """Clicks that satisfy a SQL predicate, by default a positive ad id."""
    return rows.key_filter(clicks(spark, root), predicate)


CLICK_KEY_FILTER_SQL = "SELECT adId, clickTime, receivedAt FROM ad_clicks WHERE adId > 0"


def ad_key_join(spark: SparkSession, root: str) -> DataFrame:
    """Every impression paired with every click on the same ad id."""
    return attribution.ad_key_join(impressions(spark, root), clicks(spark, root))


AD_KEY_JOIN_SQL = """
SELECT i.adId, i.impressionTime, c.clickTime
FROM ad_impressions i JOIN ad_clicks c ON i.adId = c.adId
"""

_MATCH = ("c.adId = i.adId AND c.clickTime >= i.impressionTime "
          "AND c.clickTime <= i.impressionTime + INTERVAL 60 SECOND")


def ad_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Impressions with each click of the same ad within one minute after."""
    return attribution.interval_join(impressions(spark, root), clicks(spark, root))


AD_INTERVAL_JOIN_SQL = f"""
SELECT i.adId AS impressionAdId, i.impressionTime, c.adId AS clickAdId, c.clickTime
FROM ad_impressions i JOIN ad_clicks c ON {_MATCH}
"""


def ad_attribution_batch(spark: SparkSession, root: str) -> DataFrame:
    """The interval join plus every unclicked impression padded with NULLs."""
    return attribution.interval_join(impressions(spark, root), clicks(spark, root),
                                     how="left_outer")


AD_ATTRIBUTION_BATCH_SQL = f"""
SELECT i.adId AS impressionAdId, i.impressionTime, c.adId AS clickAdId, c.clickTime
FROM ad_impressions i LEFT JOIN ad_clicks c ON {_MATCH}
"""


def unclicked_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions no click follows within one minute, with their campaign."""
    return attribution.unclicked_impressions(impressions(spark, root), clicks(spark, root))


UNCLICKED_IMPRESSIONS_SQL = f"""
SELECT i.adId, i.impressionTime, i.campaignId FROM ad_impressions i
WHERE NOT EXISTS (SELECT 1 FROM ad_clicks c WHERE {_MATCH})
"""


def unattributed_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks no impression of the same ad explains within one minute."""
    return attribution.unattributed_clicks(impressions(spark, root), clicks(spark, root))


UNATTRIBUTED_CLICKS_SQL = f"""
SELECT c.adId, c.clickTime, c.receivedAt FROM ad_clicks c
WHERE NOT EXISTS (SELECT 1 FROM ad_impressions i WHERE {_MATCH})
"""


def campaign_hourly_click_through(spark: SparkSession, root: str) -> DataFrame:
    """Distinct impressions, clicked impressions and their ratio per campaign-hour."""
    return attribution.hourly_click_through(impressions(spark, root), clicks(spark, root))


CAMPAIGN_HOURLY_CLICK_THROUGH_SQL = f"""
WITH imp AS (
  SELECT DISTINCT adId, impressionTime, campaignId FROM ad_impressions WHERE adId IS NOT NULL
), flagged AS (
  SELECT i.*, EXISTS (SELECT 1 FROM ad_clicks c WHERE {_MATCH}) AS clicked FROM imp i
)
SELECT campaignId,
       to_timestamp((epoch_us(impressionTime) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(impressionTime) // 3600000000) * 3600 + 3600) AS window_end,
       count(*) AS impressions,
       CAST(sum(CASE WHEN clicked THEN 1 ELSE 0 END) AS BIGINT) AS clicked_impressions,
       sum(CASE WHEN clicked THEN 1 ELSE 0 END) / count(*) AS click_through
FROM flagged GROUP BY 1, 2, 3
"""


def click_through_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct impressions, clicked impressions and their ratio per country that campaigns are sold in."""
    return attribution.click_through_by_country(
        impressions(spark, root), clicks(spark, root), read_table(spark, root, "ad_campaigns"))


CLICK_THROUGH_BY_COUNTRY_SQL = f"""
WITH imp AS (
  SELECT DISTINCT adId, impressionTime, campaignId FROM ad_impressions WHERE adId IS NOT NULL
), flagged AS (
  SELECT i.campaignId, EXISTS (SELECT 1 FROM ad_clicks c WHERE {_MATCH}) AS clicked FROM imp i
)
SELECT b.marketCountry AS country, count(*) AS impressions, count(*) FILTER (clicked) AS clicked_impressions,
       count(*) FILTER (clicked) / count(*) AS click_through
FROM flagged f LEFT JOIN ad_campaigns b ON b.campaignId = f.campaignId GROUP BY ALL
"""


def click_delay_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: attributed pairs and the mean, deviation and maximum delay."""
    return attribution.click_delay_by_campaign(impressions(spark, root), clicks(spark, root))


CLICK_DELAY_BY_CAMPAIGN_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT i.adId, i.impressionTime, i.campaignId, c.clickTime
  FROM ad_impressions i JOIN ad_clicks c ON {_MATCH}
), delays AS (
  SELECT campaignId, (epoch_us(clickTime) - epoch_us(impressionTime)) / 1e6 AS d FROM pairs
)
SELECT campaignId, count(*) AS pairs, avg(d) AS avg_delay_seconds,
       stddev_pop(d) AS stddev_pop_delay_seconds, max(d) AS max_delay_seconds
FROM delays GROUP BY campaignId
"""


def campaign_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Impressions per campaign, booked or served, inside and outside its flight."""
    return attribution.campaign_delivery(impressions(spark, root), read_table(spark, root, "ad_campaigns"))


CAMPAIGN_DELIVERY_REPORT_SQL = """
WITH imp AS (
  SELECT DISTINCT adId, impressionTime, campaignId FROM ad_impressions WHERE adId IS NOT NULL
)
SELECT coalesce(c.campaignId, i.campaignId) AS campaignId, c.campaignName, c.marketCountry,
       c.flightStart, c.flightEnd, count(i.adId) AS impressions,
       count(CASE WHEN c.campaignId IS NOT NULL
                   AND CAST(i.impressionTime AS DATE) >= coalesce(c.flightStart, DATE '0001-01-01')
                   AND CAST(i.impressionTime AS DATE) <= coalesce(c.flightEnd, DATE '9999-12-31')
                  THEN i.adId END) AS impressions_in_flight,
       min(i.impressionTime) AS first_impression, max(i.impressionTime) AS last_impression
FROM ad_campaigns c FULL JOIN imp i ON c.campaignId = i.campaignId
GROUP BY ALL
"""


def late_ad_events(spark: SparkSession, root: str) -> DataFrame:
    """Impression and click rows more than 10 s and 20 s behind their stream."""
    return attribution.late_ad_events(impressions(spark, root), clicks(spark, root))


def _late_sql(table: str, event: str, allowance_us: int, stream: str) -> str:
    return f"""
SELECT '{stream}' AS stream, t.adId, t.{event} AS event_time, t.receivedAt,
       (epoch_us(p.prior) - {allowance_us} - epoch_us(t.{event})) / 1e6 AS lateness_seconds
FROM {table} t JOIN (
  SELECT receivedAt,
         max(m) OVER (ORDER BY receivedAt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM (SELECT receivedAt, max({event}) AS m FROM {table} GROUP BY receivedAt)
) p ON t.receivedAt = p.receivedAt
WHERE p.prior IS NOT NULL AND epoch_us(t.{event}) < epoch_us(p.prior) - {allowance_us}
"""


LATE_AD_EVENTS_SQL = (_late_sql("ad_impressions", "impressionTime", 10_000_000, "impression")
                      + "UNION ALL" + _late_sql("ad_clicks", "clickTime", 20_000_000, "click"))


IMPRESSIONS_SQL = "SELECT adId, impressionTime, campaignId, receivedAt FROM ad_impressions"
CLICKS_SQL = "SELECT adId, clickTime, receivedAt FROM ad_clicks"
