"""Private data: fixed formats against their plain patterns, judged candidates on held-out examples."""

import random
import re

import numpy as np

from tillhouse.llm import privacy

# Made-up addresses, numbers and keys.
PIECES = [
    "a@b.c", "x.y+z@mail-1.example.com.", "@", "a@b", "a@@b.c", "a@b.c@d.e", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.02.3.4", "1..2.3.4",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (863) 555-9426", "+12", "+49 30 1234567890 12345", "+4111111111111111", "12  34", " ", "\n", "word", "é🙂", "-", ".",
]


def plain(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    ]
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]
    return [(s, e, kind) for s, _, e, kind in sorted(found)]


def test_fixed_formats_equal_plain_patterns():
    rng = random.Random(8)
    for _ in range(4000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(9)))
        assert privacy.fixed_formats(text) == plain(text), text


def test_judge_on_unseen_examples():
    judge, rng = privacy.train(), random.Random(99)
    found = {True: [], False: []}
    for _ in range(1500):
        before, value, private = privacy._example(rng)
        spans = privacy.private_spans(judge, [f"{before}{value} and more"])[0]
        found[private].append(any(not fixed for _, fixed in spans))
    assert np.mean(found[True]) > 0.85 and np.mean(found[False]) < 0.03


def test_long_numbers_and_tokens():
    """Made-up numbers of thousands of digits, and keys whose first digit comes late or never."""
    zeros, key = "0" * 5000, "qWkZrTbNcVxMgHjLpSdFqYwRtKvBnXzCmLhGfDsPqZwTrNbK"
    assert privacy.fixed_formats(f"{zeros}1.2.3.4 {zeros}.0.0.0 {zeros}999.1.1.1") == [(0, 5007, "ip"), (5008, 10014, "ip")]
    judge = privacy.train()
    for text in (key, key + "7", key + "/" + key + "+8"):
        assert [s for s, _ in privacy.private_spans(judge, [f"see {text} there"])[0]] == [(4, 4 + len(text), "secret")], text
    assert not any(privacy.private_spans(judge, ["internationalisation of client-side-rendering CONTENT_MANAGEMENT", "word" * 100000, "a-" * 100000 + "!"]))
    assert len(privacy.private_spans(judge, [("aB3" * 100000) + " 1.2.3.4"])[0]) >= 1


def test_spans_and_redaction(spark):
    texts = [None, "", "mail a@b.c or call (845) 555-3372", 'api_token = "1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae"', "9" * 300000, "a@" * 50000, "+1 4111 1111 1111 1111"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as spans")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in privacy.find_private_spans(df).collect()}
    assert got[2] == [("email", 5, 10), ("local_phone", 19, 33)] and got[3] == [("secret", 13, 53)]
    assert got[0] == got[1] == got[4] == got[5] == got[6] == []
    new = {r.doc_id: r.text for r in privacy.redact(df).collect()}
    assert new[0] is None and new[1] == "" and new[2] == "mail [EMAIL] or call [LOCAL_PHONE]"
    assert privacy.redact(df).columns == df.columns and privacy.find_private_spans(df.limit(0)).count() == 0
