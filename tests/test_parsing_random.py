"""Randomly generated log lines parsed by Spark and by a plain-Python reading
of the same rules. The lines are made up for the test."""

import random
import re

from flowtally.operators import measures as M
from flowtally.operators import records as REC

STRICT = re.compile(r"\A[+-]?[0-9]+\Z")
WORDS = ["", "x", " 7", "1.5", "中文", "\ufeff", "a b", "+", "-", "0x1", "007", "+12", "-3"]


def random_field(rng):
    roll = rng.random()
    if roll < 0.45:
        return f"{rng.choice(['', '+', '-'])}{'0' * rng.randrange(3)}{rng.randrange(10**rng.randrange(1, 10))}"
    if roll < 0.6:
        return ""
    return rng.choice(WORDS)


def random_line(rng):
    fields = [random_field(rng) for _ in range(rng.randrange(0, 13))]
    if fields and rng.random() < 0.3:
        fields[0] = "\ufeff" + fields[0]
    return "\t".join(fields) + "\t" * rng.choice([0, 0, 0, 1, 2])


def reference(value):
    """None for a dropped line, 'error' for a failing one, else (phone, up, down)."""
    trimmed = value.rstrip("\t")
    fields = trimmed.split("\t") if trimmed else []
    if len(fields) < 5:
        return None
    up, down = fields[-3], fields[-2]
    if not (STRICT.match(up) and STRICT.match(down)):
        return "error"
    u, d = int(up), int(down)
    if not (-(2**63) <= u < 2**63 and -(2**63) <= d < 2**63):
        return "error"
    return fields[1], u, d


def test_random_lines_match_plain_python(spark):
    rng = random.Random(20260310)
    values, expected = [], []
    while len(values) < 4000:
        v = random_line(rng)
        ref = reference(v)
        if ref == "error":
            continue  # failing lines are covered one by one elsewhere
        values.append(v)
        if ref is not None:
            expected.append(ref)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no int, value string")
    got = sorted(tuple(r)[1:] for r in REC.parse_traffic_log(df, keep=["line_no"]).collect())
    assert got == sorted(expected)
    sums = {}
    for phone, u, d in expected:
        a, b = sums.get(phone, (0, 0))
        sums[phone] = (a + u, b + d)
    got_sums = {r.phone: (r.up_flow, r.down_flow, r.total_flow)
                for r in M.sum_by_key(REC.parse_traffic_log(df, keep=[])).collect()}
    assert got_sums == {p: (u, d, u + d) for p, (u, d) in sums.items()}
    kept = {r.line_no for r in REC.filter_short_records(df).collect()}
    assert kept == {i for i, v in enumerate(values) if reference(v) is not None}
