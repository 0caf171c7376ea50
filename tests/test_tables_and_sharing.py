"""The typed traffic table, and logs prepared for others, on small made-up files."""

import bz2
import datetime as dt
import gzip
import os
import zlib

import pytest

from flowtally.plans import jobs, sharing
from flowtally.sinks import text as W

FULL = "1772409600123\t13900000001\tAA:BB:net\t10.0.0.1\tA.test\t\t7\tx\t10\t20\t200"
SHORT = "0\t+8613900000001\t5\t-6\t404\t\t"


@pytest.fixture()
def landing(scratch):
    files = {
        "a/x/log_1.dat": ("﻿" + FULL + "\r\n\r\n" + SHORT + "\rtoo\tshort").encode(),
        "a/x/log 2+.dat.gz": gzip.compress((SHORT + "\n" + FULL + "\n").encode()),
        "a/y/log_3.bz2": bz2.compress(f"\n\n{FULL}".encode()),
        "a/y/log_4.deflate": zlib.compress(FULL.replace("1772409600123", "1772323200000").encode()),
        "a/y/_SUCCESS": b"",
        "a/y/.hidden.crc": b"1\t2\t3\t4\t5\t6",
        "a/y/large.dat": "".join(f"1772409600123\t{k}\t{k}\t1\t200\n" for k in range(30_000)).encode(),
    }
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "wb") as f:
            f.write(content)
    return f"{scratch}/in"


LINES = [FULL, SHORT, "﻿1\t13900000001\t1\t2\t200", "", "one field", "1\t", "1\t\t3\t4\t5", "1\t139\t\t", "1\t139-0000-0001\t3\t4\t5",
         "1\t008613900000001\t3\t4\t5", "1\t+86+8613900000001\t3\t4\t5", "1\t13900000002\t3\t4\t5"]


def log_lines(spark, lines=LINES):
    return spark.createDataFrame([("log_1.dat", k, v) for k, v in enumerate(lines)], "source_file string, line_no int, value string")


def test_coded_logs_give_the_same_totals(spark, scratch):
    kept = [v for v in LINES if v != "1\t\t3\t4\t5"]
    coded = sharing.pseudonymize(log_lines(spark, kept), "made-up key")
    W.write_lines(coded, f"{scratch}/coded", ["source_file"])
    W.write_lines(log_lines(spark, kept), f"{scratch}/plain", ["source_file"])
    sums = [jobs.log_summary(spark.read.text(f"{scratch}/{name}", recursiveFileLookup=True)) for name in ("coded", "plain")]
    codes = sums[1].select(sharing.phone_code(sums[1].phone, "made-up key").alias("phone"), "up_flow", "down_flow", "total_flow")
    assert sorted(codes.collect()) == sorted(sums[0].collect())
    for before, after in zip(kept, [r.value for r in coded.orderBy("line_no").collect()]):
        one, two = before.split("\t"), after.split("\t")
        if len(one) > 1 and one[1]:
            assert len(two[1]) == 64 + min(3, len(one[1])) and two[1][:3] == one[1][:3]
            two[1] = one[1]
        assert one == two


def test_erased_subscribers_leave_no_line(spark):
    left = sharing.without_subscribers(log_lines(spark), ["13900000001"], phone_field=1)
    assert [r.value for r in left.orderBy("line_no").collect()] == [
        "", "one field", "1\t", "1\t\t3\t4\t5", "1\t139\t\t", "1\t+86+8613900000001\t3\t4\t5", "1\t13900000002\t3\t4\t5"
    ]
    summary = log_lines(spark, ["13900000001\t1\t2", "139-00000001\t1\t2\t3", "", "2\t13900000001\t2"])
    left = sharing.without_subscribers(summary, ["13900000001"], phone_field=0)
    assert sorted(r.value for r in left.collect()) == ["", "2\t13900000001\t2"]
