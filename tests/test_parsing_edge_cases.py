"""Edge cases of log and summary parsing, prefix buckets and overflow, on
small rows built here."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowtally.functions import buckets as B
from flowtally.functions import fields as X
from flowtally.operators import measures as M
from flowtally.operators import records as REC

T = "\t"


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no int, value string")


def parsed(spark, values):
    df = REC.parse_traffic_log(lines(spark, values), keep=["line_no"])
    return sorted(tuple(r)[1:] for r in df.collect())


def test_log_line_widths_and_trailing_fields(spark):
    values = [
        T.join("t A m i h c 1 2 10 20 200".split()),  # standard width
        T.join(["t", "A", "1", "2", "200"]),  # minimum width
        T.join(["t", "A", "1", "2"]),  # four fields: dropped
        "",  # empty line: dropped
        T.join(["t", "A", "1", "2", "", ""]),  # four fields once trailing tabs go
        T.join(["t", "A", "3", "4", "200", "", ""]),  # trailing tabs removed
        T.join("t A m i h c 1 2 10 20".split()) + T,  # empty status shifts measures
        T.join(["t", "", "5", "6", "200"]),  # empty phone is a key
        T.join(["t", "007", "+5", "-6", "500"]),  # text key, signs, status ignored
        T.join(["t", "B", "0009", "0", "200"]),  # leading zeros
    ]
    assert parsed(spark, values) == sorted([
        ("A", 10, 20), ("A", 1, 2), ("A", 3, 4), ("A", 2, 10),
        ("", 5, 6), ("007", 5, -6), ("B", 9, 0),
    ])


def test_filter_keeps_rows_unchanged(spark):
    values = [T.join(["t", "A", "1", "2", "200", "", ""]), T.join(["t", "A", "1", "2", "", ""])]
    kept = REC.filter_short_records(lines(spark, values)).collect()
    assert [r.value for r in kept] == [values[0]]


@pytest.mark.parametrize(
    "measure",
    [" 5", "5 ", "1.5", "", "abc", "9223372036854775808", "-9223372036854775809", "١٢", "+-1", "0x10"],
)
def test_malformed_measure_fails(spark, measure):
    values = [T.join(["t", "A", measure, "6", "200"])]
    with pytest.raises(PySparkException):
        M.sum_by_key(REC.parse_traffic_log(lines(spark, values), keep=[])).collect()


def test_extreme_measures_parse(spark):
    values = [T.join(["t", "A", "9223372036854775807", "-9223372036854775808", "200"])]
    assert parsed(spark, values) == [("A", 9223372036854775807, -9223372036854775808)]


def test_sum_overflow_fails(spark):
    values = [T.join(["t", "A", "9223372036854775807", "0", "1"]), T.join(["t", "A", "1", "0", "1"])]
    with pytest.raises(PySparkException):
        M.sum_by_key(REC.parse_traffic_log(lines(spark, values), keep=[])).collect()


def test_only_the_final_sum_can_overflow(spark):
    df = spark.createDataFrame([(2**63 - 1,), (1,), (-1,)], "n bigint").coalesce(1)
    assert df.agg(X.checked_sum("n").alias("s")).first().s == 2**63 - 1


def test_total_overflow_fails(spark):
    values = [T.join(["t", "A", "9223372036854775807", "1", "1"])]
    with pytest.raises(PySparkException):
        M.sum_by_key(REC.parse_traffic_log(lines(spark, values), keep=[])).collect()


def test_negative_measures_and_duplicates_sum(spark):
    row = T.join(["t", "A", "5", "-2", "200"])
    got = M.sum_by_key(REC.parse_traffic_log(lines(spark, [row, row, row]), keep=[])).collect()
    assert [tuple(r) for r in got] == [("A", 15, -6, 9)]


def test_empty_input_gives_no_rows(spark):
    assert M.sum_by_key(REC.parse_traffic_log(lines(spark, []), keep=[])).collect() == []


def test_summary_lines(spark):
    values = [T.join(["A", "1", "2", "999"]), T.join(["A", "1", "2"]), T.join(["B", "+4", "0", "4", "note"])]
    df = REC.parse_traffic_summary(lines(spark, values), keep=[])
    got = sorted(tuple(r) for r in M.add_total(df).collect())
    assert got == [("A", 1, 2, 3), ("A", 1, 2, 3), ("B", 4, 0, 4)]


@pytest.mark.parametrize("value", [T.join(["A", "1"]), "", T.join(["A", "x", "1"])])
def test_bad_summary_line_fails(spark, value):
    with pytest.raises(PySparkException):
        REC.parse_traffic_summary(lines(spark, [value]), keep=[]).collect()


def test_summary_total_overflow_fails(spark):
    df = REC.parse_traffic_summary(lines(spark, [T.join(["A", "9223372036854775807", "1"])]), keep=[])
    with pytest.raises(PySparkException):
        M.add_total(df).collect()


BUCKETS = {
    "13012345678": 0, "139": 0, "139-1234-5678": 0,
    "15000000000": 1, "159": 1,
    "180": 2, "18999999999": 2,
    "129": 3, "140": 3, "149": 3, "160": 3, "179": 3, "190": 3,
    "013": 3, "+8613912345678": 3, "-12": 3, "008613912345678": 3,
}


def test_prefix_buckets(spark):
    df = spark.createDataFrame([(p,) for p in BUCKETS], "phone string")
    got = {r.phone: r.b for r in df.select("phone", B.prefix_bucket(F.col("phone")).alias("b")).collect()}
    assert got == BUCKETS


@pytest.mark.parametrize("phone", ["abc", "13", "", "1 3", " 13", "１３０"])
def test_bad_prefix_fails(spark, phone):
    df = spark.createDataFrame([(phone,)], "phone string")
    with pytest.raises(PySparkException):
        df.select(B.prefix_bucket(F.col("phone"))).collect()


@pytest.mark.parametrize(
    "value,reason",
    [
        ("", "short"),
        (T.join(["t", "A", "1", "2"]), "short"),
        (T.join(["t", "13", "1", "2", "200"]), "bad_phone"),
        (T.join(["t", "abc1", "1", "2", "200"]), "bad_phone"),
        (T.join(["t", "139", " 1", "2", "200"]), "bad_up"),
        (T.join(["t", "139", "1", "2.5", "200"]), "bad_down"),
        (T.join(["t", "139", "1", "99999999999999999999", "200"]), "bad_down"),
        (T.join(["t", "139", "1", "2", "200"]), None),
    ],
)
def test_line_check_reasons(spark, value, reason):
    df = REC.with_fields(lines(spark, [value]))
    assert df.select(REC.line_check(F.col(REC.FIELDS)).alias("r")).collect()[0].r == reason


@pytest.fixture()
def ansi_off(spark):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


@pytest.mark.parametrize(
    "values",
    [
        [T.join(["t", "A", "1.5", "6", "200"])],
        [T.join(["t", "A", "9223372036854775808", "6", "200"])],
        [T.join(["t", "A", "9223372036854775807", "0", "1"]), T.join(["t", "A", "1", "0", "1"])],
        [T.join(["t", "A", "9223372036854775807", "1", "1"])],
    ],
)
def test_errors_do_not_depend_on_ansi_mode(ansi_off, values):
    with pytest.raises(PySparkException):
        M.sum_by_key(REC.parse_traffic_log(lines(ansi_off, values), keep=[])).collect()


def test_prefix_errors_do_not_depend_on_ansi_mode(ansi_off):
    df = ansi_off.createDataFrame([("ab3",)], "phone string")
    with pytest.raises(PySparkException):
        df.select(B.prefix_bucket(F.col("phone"))).collect()
