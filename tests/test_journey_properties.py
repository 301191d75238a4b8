"""Randomised journeys against a plain-Python statement of the rules: labels, same-second duplicates, first conversion, cut."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pathcredit.config import Periods
from pathcredit.operators import channels, journeys

T0 = dt.datetime(2025, 3, 20, 10, 0, 0)
HIER = [(1, 9, 9, "D", "X"), (2, 9, 9, "S", "Y"), (2, 9, 9, "S", "Z"), (2, 9, 9, "S", "Y")]
TOUCH = "touch_id bigint, user_id string, event_time timestamp_ntz, kind string, placement_id bigint"
CONV = "conversion_id bigint, user_id string, event_time timestamp_ntz, revenue decimal(18,4), placement_id bigint, keyword_id string, os_id bigint, browser_id bigint, site_id bigint"
PAIRS = {1: [("D", "X")], 2: [("S", "Y"), ("S", "Z")]}

touch_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=30),  # touch id (repeats are replays)
        st.sampled_from(["u1", "u2", "u3"]),
        st.integers(min_value=0, max_value=5),  # seconds: many ties
        st.sampled_from(["click", "impression"]),
        st.sampled_from([1, 2, 3]),  # 3 has no hierarchy row
    ),
    min_size=1,
    max_size=25,
)
conv_rows = st.lists(
    st.tuples(st.integers(min_value=100, max_value=110), st.sampled_from(["u1", "u2", "u3", "u4"]), st.integers(min_value=0, max_value=6)),
    max_size=6,
)


def _brute(touches, convs):
    by_id = {}
    for tid, u, s, k, p in touches:
        by_id.setdefault(tid, (tid, u, s, k, p))  # a touch id names one line; repeats are copies
    labelled = [(tid, u, s, k, ch, sub) for tid, u, s, k, p in by_id.values() for ch, sub in PAIRS.get(p, [("Other", "Other")])]
    best = {}
    for tid, u, s, k, ch, sub in labelled:
        key = (u, ch, sub, s)
        rank = (0 if k == "click" else 1, tid)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (tid, u, s, k, ch, sub))
    kept = [v[1] for v in best.values()]
    touched = {t[1] for t in kept}
    first = {}
    for cid, u, s in {c[0]: c for c in convs}.values():
        if u in touched and (u not in first or (s, cid) < first[u]):
            first[u] = (s, cid)
    out = set()
    for tid, u, s, k, ch, sub in kept:
        conv = first.get(u)
        is_conv = conv is not None and any(t[1] == u and t[2] < conv[0] for t in kept)
        if not is_conv:
            out.add((tid, ch, sub, False, None))
        elif s < conv[0]:
            out.add((tid, ch, sub, True, conv[0]))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(touches=touch_rows, convs=conv_rows)
def test_journeys_follow_the_rules(spark, touches, convs):
    copies = {}
    rows = []
    for tid, u, s, k, p in touches:
        line = copies.setdefault(tid, (tid, u, T0 + dt.timedelta(seconds=s), k, p))
        rows.append(line)
    t = spark.createDataFrame(rows, TOUCH)
    h = spark.createDataFrame(HIER, "placement_id bigint, campaign_id bigint, site_id bigint, channel string, sub_channel string")
    crow = {}
    for cid, u, s in convs:
        crow.setdefault(cid, (cid, u, T0 + dt.timedelta(seconds=s), None, 0, "0", 1, 1, 0))
    c = spark.createDataFrame(list(crow.values()), CONV)
    mapped = channels.dedupe_touches(channels.map_by_placement(t, h, "left"))
    warm = spark.createDataFrame([], "user_id string")
    first = journeys.first_conversions(c, mapped, warm, Periods())
    got = {
        (r["touch_id"], r["channel"], r["sub_channel"], r["converted"], r["conv_time"])
        for r in journeys.build_journeys(mapped, first).collect()
    }
    want = {
        (tid, ch, sub, conv, None if s is None else T0 + dt.timedelta(seconds=s))
        for tid, ch, sub, conv, s in _brute([(r[0], r[1], int((r[2] - T0).total_seconds()), r[3], r[4]) for r in rows],
                                            [(v[0], v[1], int((v[2] - T0).total_seconds())) for v in crow.values()])
    }
    assert got == want
