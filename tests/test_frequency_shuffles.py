"""The frequency datasets move each user's rows once, before they are expanded."""

from __future__ import annotations

import datetime as dt
import re

from pathcredit.operators import dashboard


def test_expanded_frequency_rows_are_counted_where_they_are(spark):
    sample = spark.createDataFrame([("a", "D", "X", dt.datetime(2025, 3, 1), True)], "user_id string, channel string, sub_channel string, event_time timestamp_ntz, converted boolean")
    found = dashboard.frequency_responses(sample)
    moved = re.findall(r"Exchange hashpartitioning\(([^)]*)", found._jdf.queryExecution().executedPlan().toString())
    assert not [keys for keys in moved if "user_id" in keys and "grain" in keys]
    assert {(r["grain"], r["span"], r["frequency"], r["users"], r["converters"]) for r in found.collect()} == {
        (grain, span, 1, 1, 1) for grain in ("channel", "sub_channel") for span in dashboard.SPANS
    }
