"""Revisits against a search through all earlier captures."""

import datetime as dt
import random

from tillhouse.llm import revisits

SCHEMA = "capture_id long, url string, fetched_at timestamp, revisit boolean, headers map<string,string>, digest string, body string, outcome int"


def expected(rows):
    found = {}
    for i, url, at, revisit, headers, digest, _, _ in rows:
        if not revisit:
            continue
        earlier = [r for r in rows if not r[3] and at and url and r[1] and r[2] and r[1].split("#")[0] == url.split("#")[0] and r[2] < at]
        if not earlier:
            found[i] = (None, "missing")
            continue
        o = max(earlier, key=lambda r: (r[2], r[0]))
        mine, theirs = headers or {}, o[4] or {}
        pairs = [(mine.get("ETag"), theirs.get("ETag")), (digest, o[5])]
        verdict = next((a == b for a, b in pairs if a and b), None)
        found[i] = (o[0], {None: "unverified", True: "merged", False: "changed"}[verdict])
    return found


def test_equals_search(spark):
    rng, start, rows = random.Random(4), dt.datetime(2024, 1, 1), []
    for i in range(400):
        url = rng.choice(["http://a.example/x", "http://a.example/x#top", "http://b.example/y?p=1", None, f"http://c.example/{i % 40}"])
        at = rng.choice([None] + [start + dt.timedelta(hours=rng.randrange(90))] * 20)
        headers = rng.choice([None, {}, {"ETag": rng.choice("ab")}, {"ETag": "a", "Date": str(i)}])
        revisit = rng.random() < 0.5
        rows.append((i, url, at, revisit, headers, rng.choice([None, "d1", "d2"]), None if revisit else f"body {i}", 1))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.capture_id: r for r in revisits.resolve_revisits(df).collect()}
    assert {i: (r.original_id, r.outcome) for i, r in got.items()} == expected(rows)
    assert all(r.body == (f"body {r.original_id}" if r.outcome == "merged" else None) for r in got.values())
    assert revisits.resolve_revisits(df.limit(0)).count() == 0


def test_headers_and_repeated_rows(spark):
    at = dt.datetime(2024, 1, 1)
    stored = {"Content-Type": "text/html", "content-type": "text/html", "ETag": 'W/"1"', "Date": "monday"}
    rows = [(1, "https://www.a.example:443/p/?b=2&a=1&utm_source=x", at, False, stored, None, "text", 0)]
    rows += [(2, "http://A.example/p?a=1&b=2#end", at + dt.timedelta(days=40), True, {"etag": '"1"', "Date": "friday", "Content-Type": "none"}, None, None, 0)] * 2
    got = revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 2 and {r.body for r in got} == {"text"}
    assert got[0].headers == {"content-type": "text/html", "etag": '"1"', "date": "friday"}
