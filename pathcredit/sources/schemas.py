"""Declared schemas of every input table.

Logs are read with these schemas rather than inferred ones, so a file with a
missing or retyped column fails at read time instead of deep in a report.
Times are naive timestamps holding UTC; money is ``decimal(18,4)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_M = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_AD_COLUMNS = (
    ("touch_id", _L),
    ("user_id", _S),
    ("event_time", _TS),
    ("log_date", _D),
    ("advertiser_id", _L),
    ("campaign_id", _L),
    ("placement_id", _L),
    ("site_id", _L),
    ("os_id", _L),
    ("browser_id", _L),
    ("city_id", _L),
)

SCHEMAS: dict[str, T.StructType] = {
    "ad_impressions": _struct(*_AD_COLUMNS),
    "ad_clicks": _struct(*_AD_COLUMNS, ("keyword_id", _S)),
    "site_activity": _struct(
        ("conversion_id", _L),
        ("user_id", _S),
        ("event_time", _TS),
        ("log_date", _D),
        ("activity_id", _S),
        ("activity_type", _S),
        ("activity_sub_type", _S),
        ("event_id", _L),
        ("revenue", _M),
        ("advertiser_id", _L),
        ("campaign_id", _L),
        ("placement_id", _L),
        ("site_id", _L),
        ("keyword_id", _S),
        ("os_id", _L),
        ("browser_id", _L),
        ("spot_id", _L),
    ),
    "placement_hierarchy": _struct(
        ("placement_id", _L), ("campaign_id", _L), ("site_id", _L), ("channel", _S), ("sub_channel", _S)
    ),
    "keyword_hierarchy": _struct(("match_value", _S), ("placement_id", _L), ("channel", _S), ("sub_channel", _S)),
    "search_keywords": _struct(("keyword_id", _S), ("search_campaign", _S), ("search_ad_group", _S)),
    "activity_categories": _struct(
        ("activity_id", _S), ("activity_type", _S), ("activity_sub_type", _S), ("spot_id", _L), ("report_name", _S)
    ),
    "advertiser_spots": _struct(("advertiser_id", _L), ("spot_id", _L)),
    "os_lookup": _struct(("os_id", _L), ("os", _S)),
    "city_lookup": _struct(("city_id", _L), ("city", _S)),
    "channel_costs": _struct(
        ("date", _S),
        ("channel", _S),
        ("sub_channel", _S),
        ("impressions", _L),
        ("clicks", _L),
        ("media_cost", _M),
        ("revenue", _M),
    ),
    "placement_delivery": _struct(
        ("date", _D),
        ("network_id", _L),
        ("advertiser_id", _L),
        ("campaign_id", _L),
        ("placement_id", _L),
        ("cost_method", _S),
        ("rate", _M),
        ("conversions", _L),
        ("clicks", _L),
        ("impressions", _L),
        ("planned_spend", _M),
        ("reconciled_spend", _M),
    ),
}

# Side files keep their size whatever the size of the logs; they are the
# only tables that joins may broadcast without a further size check.
SIDE_FILES = frozenset(
    {
        "placement_hierarchy",
        "keyword_hierarchy",
        "search_keywords",
        "activity_categories",
        "advertiser_spots",
        "os_lookup",
        "city_lookup",
    }
)

LOGS = ("ad_impressions", "ad_clicks", "site_activity")

# The typed touch table written by ingestion (one row per touch).
TOUCH_TABLE = _struct(
    ("touch_id", _L),
    ("kind", _S),
    ("user_id", _S),
    ("event_time", _TS),
    ("date", _D),
    ("week", _S),
    ("month", _S),
    ("advertiser_id", _L),
    ("campaign_id", _L),
    ("placement_id", _L),
    ("site_id", _L),
    ("keyword_id", _S),
    ("os_id", _L),
    ("browser_id", _L),
    ("city_id", _L),
)
