"""A small, independent pure-Python model of the indicator-trend rules.

Tests run the Spark jobs and this model on the same rows and compare.  The
model favours obviousness over speed: it walks rows one by one.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np

WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SHAPE = re.compile(r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                   r"(\d{2}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2}) (\d{4})", re.ASCII)
# '.' of the Java patterns: anything but LF, CR, U+0085, U+2028, U+2029.
DOT = "[^\n\r\u0085\u2028\u2029]"
HASH = re.compile(r"[0-9a-f]{64}")
LINK = re.compile(DOT + "*(app" + DOT + "any" + DOT + "run|virustotal" + DOT + "com|github" + DOT + "com)/" + DOT + "*")
WIN = re.compile(r"[a-z]:(\\|//)" + DOT + r"*[A-Za-z0-9_]")
UNIX = re.compile(r"/[A-Za-z0-9_]+/" + DOT + "*")


def _reject(msg):
    raise ValueError(msg)


def parse_created_at(s):
    if not isinstance(s, str):
        return None
    m = SHAPE.fullmatch(s)
    if not m:
        return None
    wd, mon, day, hh, mm, ss, sign, oh, om, year = m.groups()
    try:
        local = dt.datetime(int(year), MONTHS.index(mon) + 1, int(day), int(hh), int(mm), int(ss))
    except ValueError:
        return None
    if int(om) > 59 or int(oh) > 18:
        return None
    if WEEKDAYS[local.weekday()] != wd:
        return None
    off = dt.timedelta(hours=int(oh), minutes=int(om))
    return local - off if sign == "+" else local + off


def classify(value):
    """(reason, post dict or None) for one raw line."""
    if value is None or not value.startswith("{"):
        return "not_json", None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject).raw_decode(value)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if "errors" in obj:
        return "api_error", None
    if "created_at" not in obj or "text" not in obj:
        return "missing_field", None
    ts = parse_created_at(obj["created_at"])
    if ts is None:
        return "bad_timestamp", None
    text = obj["text"]
    if isinstance(text, (dict, list)):
        text = ""
    elif isinstance(text, bool):
        text = "true" if text else "false"
    elif text is not None and not isinstance(text, str):
        text = json.dumps(text)

    def as_int(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None

    def get(o, *path):
        for p in path:
            if not isinstance(o, dict) or p not in o:
                return None
            o = o[p]
        return o

    lang = obj.get("lang")
    return None, {
        "ts": ts, "text": text, "post_id": as_int(obj.get("id")), "user_id": as_int(get(obj, "user", "id")),
        "reply_to_user_id": as_int(obj.get("in_reply_to_user_id")),
        "reposted_user_id": as_int(get(obj, "retweeted_status", "user", "id")),
        "lang": lang if isinstance(lang, str) else None,
    }


def tokens(text):
    if not text:
        return []
    return [t for t in re.split("[ \t\n\r\f]+", text.lower()) if t]


def utf16_len(t):
    return len(t.encode("utf-16-le")) // 2


def is_candidate(t):
    return utf16_len(t) >= 5 and t[0] not in "#@"


def kinds(t):
    return {
        "hash": bool(HASH.fullmatch(t)),
        "link": bool(LINK.fullmatch(t)),
        "windows_path": bool(WIN.fullmatch(t)),
        "unix_path": bool(UNIX.fullmatch(t)) and not t.startswith("/u/"),
    }


def is_forum(t):
    return t.startswith("/r/") and "/" not in t[3:]


def is_mention(t):
    return is_candidate(t) and any(kinds(t).values()) and not is_forum(t)


def posts_of(lines):
    """lines: iterable of (line_id, value); replays removed by line_id."""
    seen = {}
    for line_id, value in lines:
        seen.setdefault(line_id, value)
    out, rejects = {}, {}
    for line_id, value in seen.items():
        reason, post = classify(value)
        if post is None:
            rejects[line_id] = reason
        else:
            out[line_id] = post
    return out, rejects


def mentions(posts):
    rows = []
    for line_id, p in posts.items():
        for i, t in enumerate(tokens(p["text"]), start=1):
            if is_mention(t):
                rows.append((line_id, i, t, p["ts"]))
    return rows


def hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def counts(mention_rows):
    agg = {}
    for _, _, t, ts in mention_rows:
        k = (t, hour(ts))
        c, f = agg.get(k, (0, ts))
        agg[k] = (c + 1, min(f, ts))
    return {k: v for k, v in agg.items()}


def trend_state(total, entries, last, tol=0.01):
    f = np.float32
    if entries == 1:
        return "INCREASING"
    mean = f(f(total) / f(entries))
    change = f(f(f(last) - mean) / mean)
    if abs(change) < f(tol):
        return "NO_CHANGE"
    return "INCREASING" if change > 0 else "DECREASING"


def trends(count_map, size=5, tol=0.01):
    by_token = {}
    for (t, ws), (c, _) in count_map.items():
        by_token.setdefault(t, []).append((ws, c))
    out = {}
    for t, rows in by_token.items():
        rows.sort()
        for i, (ws, c) in enumerate(rows):
            window = [x for _, x in rows[max(0, i - size + 1): i + 1]]
            out[(t, ws)] = trend_state(sum(window), len(window), c, tol)
    return out


def cooldown(times, hours=24, prior=()):
    """New alert times among sorted rising `times`, given prior alert times."""
    events = sorted([(p, 0) for p in set(prior)] + [(x, 1) for x in times if x not in set(prior)])
    last, alerts = None, []
    for x, kind in events:
        if kind == 0:
            last = x
        elif last is None or (hours is not None and x - last >= dt.timedelta(hours=hours)):
            alerts.append(x)
            last = x
    return alerts
