"""Batch operators against straightforward Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from postlens.operators import approx, hashtags, quality, rankings, timeline
from postlens.sources.tables import read_posts

MONTHS = {m: i + 1 for i, m in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"])}
SHAPE = re.compile(r"^([A-Za-z]{3}) (\d{1,2}), (\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$")


def parse_created(s):
    m = SHAPE.match(s or "")
    if not m or m.group(1).lower() not in MONTHS:
        return None
    mon, day, year, hour, minute, sec, ampm = m.groups()
    h = int(hour)
    if not 1 <= h <= 12:
        return None
    h = h % 12 + (12 if ampm.lower() == "pm" else 0)
    try:
        return dt.datetime(int(year), MONTHS[mon.lower()], int(day), h, int(minute), int(sec))
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    rows = pq.read_table(f"{folder}/posts.parquet").to_pylist()
    return read_posts(spark, folder), rows


def tags_of(r):
    return [e["text"].lower() for e in (r["hashtagEntities"] or []) if e and e["text"] is not None]


def test_all_hashtags(case):
    posts, rows = case
    occ, pc = Counter(), Counter()
    for r in rows:
        t = tags_of(r)
        occ.update(t)
        pc.update(set(t))
    got = {r["tag"]: (r["post_count"], r["occurrences"]) for r in hashtags.all_hashtags_casefolded(posts).collect()}
    assert got == {t: (pc[t], occ[t]) for t in occ}


def test_cooccurrence_pairs(case):
    posts, rows = case
    want = Counter()
    for r in rows:
        t = sorted(set(tags_of(r)))
        want.update((a, b) for i, a in enumerate(t) for b in t[i + 1:])
    got = {(r["tag_a"], r["tag_b"]): r["post_count"] for r in hashtags.hashtag_cooccurrence_pairs(posts).collect()}
    assert got == dict(want)


def test_hourly_and_daily(case):
    posts, rows = case
    hours, users, days = Counter(), defaultdict(set), Counter()
    for r in rows:
        t = parse_created(r["createdAt"])
        if t is None:
            continue
        h = t.replace(minute=0, second=0)
        hours[h] += 1
        if r["user"] and r["user"]["id"] is not None:
            users[h].add(r["user"]["id"])
        if r["user"] and r["user"]["timeZone"] is not None:
            days[(r["user"]["timeZone"], t.date())] += 1
    got = {r["hour_start"]: (r["post_count"], r["distinct_authors"]) for r in timeline.hourly_post_counts(posts).collect()}
    assert got == {h: (n, len(users[h])) for h, n in hours.items()}
    got_days = {(r["time_zone"], r["created_day"]): r["post_count"] for r in timeline.zone_activity_by_day(posts).collect()}
    assert got_days == dict(days)


def test_sessions(case):
    posts, rows = case
    per_user = defaultdict(list)
    for r in rows:
        t = parse_created(r["createdAt"])
        if t is not None and r["user"] and r["user"]["id"] is not None:
            per_user[r["user"]["id"]].append(t)
    want = set()
    gap = dt.timedelta(minutes=30)
    for u, ts in per_user.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= gap:
                want.add((u, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        want.add((u, start, last + gap, n))
    got = {tuple(r) for r in timeline.user_activity_sessions(posts).collect()}
    assert got == want


def test_last_post_per_second(case):
    posts, rows = case
    best = {}
    for r in rows:
        t = parse_created(r["createdAt"])
        if t is None:
            continue
        key = (t, r["id"], r["received_at"].replace(tzinfo=None))
        if t not in best or key > best[t]:
            best[t] = key
    got = {r["window_start"]: (r["id"], r["received_at"]) for r in timeline.last_post_per_interval(posts).collect()}
    assert got == {t: (k[1], k[2]) for t, k in best.items()}


def test_language_counts_sum_to_rows(case):
    posts, rows = case
    got = rankings.language_counts(posts).collect()
    assert sum(r["post_count"] for r in got) == len(rows)
    top = [(r["lang"], r["post_count"]) for r in rankings.top_languages(posts).orderBy("rank").collect()]
    ordered = sorted(((r["lang"], r["post_count"]) for r in got), key=lambda x: (-x[1], x[0] is None, x[0] or ""))
    assert top == ordered[:15]


def test_top_terms(case):
    posts, rows = case
    token = re.compile(r"[^\W]+", re.UNICODE)
    occ, pc = Counter(), Counter()
    for r in rows:
        if r["text"] is None:
            continue
        toks = token.findall(r["text"].lower())
        occ.update(toks)
        pc.update(set(toks))
    got = rankings.top_terms(posts).orderBy("rank").collect()
    assert len(got) == 100
    for r in got[:20]:
        assert (r["occurrences"], r["post_count"]) == (occ[r["term"]], pc[r["term"]])


def test_validate_posts_counts(case):
    posts, rows = case
    want = Counter()
    for r in rows:
        u = r["user"]
        if u is None:
            want["no_user"] += 1
        elif u["screenName"] is None or not u["screenName"].strip():
            want["no_screen_name"] += 1
        elif parse_created(r["createdAt"]) is None:
            want["bad_created_at"] += 1
        elif r["text"] is None:
            want["no_text"] += 1
        elif r["retweetCount"] < 0 or r["favoriteCount"] < 0 or (u["followersCount"] or 0) < 0 or (u["favouritesCount"] or 0) < 0:
            want["negative_counter"] += 1
    got = Counter(r["reason"] for r in quality.validate_posts(posts).collect())
    assert got == want


def test_approximations_within_bounds(case):
    posts, rows = case
    users = defaultdict(set)
    for r in rows:
        u = r["user"]
        lang = u["lang"] if u else None
        if u and u["id"] is not None:
            users[lang].add(u["id"])
        else:
            users.setdefault(lang, set())
    for r in approx.approx_distinct_users_per_language(posts).collect():
        exact = len(users[r["lang"]])
        assert abs(r["approx_users"] - exact) <= 0.05 * exact
    occ = Counter(t for r in rows for t in tags_of(r))
    total = sum(occ.values())
    got = {r["tag"]: r["approx_count"] for r in approx.approx_hashtag_heavy_hitters(posts).collect()}
    for tag, n in occ.items():
        if n >= 0.01 * total:
            assert tag in got
        if n < 0.005 * total:
            assert tag not in got
    for tag, n in got.items():
        assert abs(n - occ[tag]) <= 0.001 * total


def test_quantile_ranks(case):
    posts, rows = case
    per = defaultdict(list)
    for r in rows:
        u = r["user"]
        if u and u["followersCount"] is not None:
            per[u["lang"]].append(u["followersCount"])
    for r in approx.approx_follower_quantiles(posts).collect():
        vals = sorted(per[r["lang"]])
        assert r["rows"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = sum(1 for v in vals if v < r[col])
            hi = sum(1 for v in vals if v <= r[col])
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_hourly_bursts(case):
    posts, rows = case
    counts = Counter()
    for r in rows:
        t = parse_created(r["createdAt"])
        if t is None:
            continue
        for tag in set(tags_of(r)):
            counts[(tag, t.replace(minute=0, second=0))] += 1
    want = set()
    for (tag, hour), n in counts.items():
        trailing = sum(c for (t2, h2), c in counts.items() if t2 == tag and hour - dt.timedelta(hours=24) <= h2 < hour) / 24
        if (trailing == 0 or n >= 3 * trailing):
            want.add((tag, hour, n))
    got = {(r["tag"], r["hour_start"], r["post_count"]) for r in hashtags.hashtag_hourly_bursts(posts).collect()}
    assert got == want


def test_daily_trend_and_late_arrivals(case):
    posts, rows = case
    trend = Counter()
    runs = defaultdict(lambda: [0, 0, 0, None])
    for r in rows:
        t = parse_created(r["createdAt"])
        stats = runs[r["run_id"]]
        stats[0] += 1
        if t is None:
            continue
        for tag in set(tags_of(r)):
            trend[(t.date(), tag)] += 1
        delay = (r["received_at"].replace(tzinfo=None) - t) // dt.timedelta(seconds=1)
        stats[1] += 1
        stats[2] += delay > 3600
        stats[3] = delay if stats[3] is None else max(stats[3], delay)
    got = {(r["created_day"], r["tag"]): r["post_count"] for r in hashtags.hashtag_daily_trend(posts).collect()}
    assert got == dict(trend)
    late = {r["run_id"]: [r["rows"], r["timed_rows"], r["late_rows"], r["max_delay_seconds"]] for r in timeline.late_arrival_report(posts).collect()}
    assert late == {k: v for k, v in runs.items()}


def test_terms_per_run_and_reach(case):
    posts, rows = case
    token = re.compile(r"[^\W]+", re.UNICODE)
    occ = defaultdict(Counter)
    for r in rows:
        if r["text"] is not None:
            occ[r["run_id"]].update(token.findall(r["text"].lower()))
    got = defaultdict(list)
    for r in rankings.top_terms_per_run(posts).collect():
        got[r["run_id"]].append((r["rank"], r["term"], r["occurrences"]))
    for run_id, items in got.items():
        items.sort()
        want = sorted(occ[run_id].items(), key=lambda x: (-x[1], x[0]))[:20]
        assert [(t, n) for _, t, n in items] == want
    latest = {}
    for r in rows:
        u, t = r["user"], parse_created(r["createdAt"])
        if not u or u["id"] is None or u["timeZone"] is None or t is None:
            continue
        key = (u["timeZone"], t.date(), u["id"])
        order = (r["received_at"], r["id"])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, u["followersCount"])
    reach = defaultdict(lambda: [0, None])
    for (zone, day, _), (_, fol) in latest.items():
        entry = reach[(zone, day)]
        entry[0] += 1
        if fol is not None:
            entry[1] = (entry[1] or 0) + fol
    got_reach = {(r["time_zone"], r["created_day"]): [r["authors"], r["follower_reach"]] for r in timeline.author_reach_by_zone(posts).collect()}
    assert got_reach == dict(reach)
