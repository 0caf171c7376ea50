"""Readers, writers and jobs on small files written by the tests."""

import bz2
import gzip
import os
import zlib

import pytest
from pyspark.errors import PySparkException

from flowtally.plans import jobs
from flowtally.plans.landing import codec_inventory
from flowtally.sinks import text as W
from flowtally.sources import text as S

RAW = b"\xef\xbb\xbfa\tb\r\nc\xe4\xb8\xad\rd\n\nlast"
RAW_LINES = ["a\tb", "c中", "d", "", "last"]
RAW_OFFSETS = [0, 8, 13, 15, 16]


def write(folder, name, data):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_terminators_bom_and_final_line(spark, scratch):
    write(scratch, "p.dat", RAW)
    assert [r.value for r in S.scan_text_lines(spark, scratch).collect()] == RAW_LINES


def test_codecs_give_the_same_rows_and_leave_input_alone(spark, scratch):
    write(scratch, "in/p.dat", RAW)
    write(scratch, "in/g.dat.gz", gzip.compress(RAW))
    write(scratch, "in/sub/b.dat.bz2", bz2.compress(RAW))
    write(scratch, "in/z.dat.deflate", zlib.compress(RAW))
    write(scratch, "in/_x", b"junk\n")
    write(scratch, "in/.y", b"junk\n")
    write(scratch, "in/empty.dat", b"")
    before = sorted(os.listdir(os.path.join(scratch, "in")))
    rows = [r.value for r in S.scan_compressed(spark, os.path.join(scratch, "in")).collect()]
    assert sorted(rows) == sorted(RAW_LINES * 4)
    assert sorted(os.listdir(os.path.join(scratch, "in"))) == before


def test_codec_inventory_counts_empty_files(spark, scratch):
    write(scratch, "p.dat", RAW)
    write(scratch, "g.dat.gz", gzip.compress(RAW))
    write(scratch, "e.dat.gz", gzip.compress(b""))
    write(scratch, "zero.dat", b"")
    write(scratch, "mark.dat", b"\xef\xbb\xbf")
    write(scratch, "_SUCCESS", b"")
    got = {r.codec: tuple(r)[1:] for r in codec_inventory(spark, scratch).collect()}
    assert got == {
        "none": (3, len(RAW) + 3, len(RAW) + 3, 6),
        "gzip": (2, len(gzip.compress(RAW)) + len(gzip.compress(b"")), len(RAW), 5),
    }


def test_small_files_are_packed(spark, scratch):
    for i in range(200):
        write(scratch, f"f{i:03d}.dat", f"line {i}\n".encode())
    df = S.scan_small_files(spark, scratch)
    assert df.count() == 200
    assert df.rdd.getNumPartitions() == 1


def test_jobs_pack_reads_whatever_the_cores(spark, scratch):
    for i in range(2):
        write(scratch, f"f{i}.dat", b"line")
    names = ["spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes"]
    spark.conf.set(names[0], "1000")
    try:
        with S.packed_reads(spark):
            assert S.scan_text_lines(spark, scratch).rdd.getNumPartitions() == 1
        assert spark.conf.get(names[0]) == "1000"
    finally:
        for name in names:
            spark.conf.unset(name)


def test_job_output_reads_part_files_only(spark, scratch):
    write(scratch, "out/run_1/part-r-00000", b"A\t1\t2\t3\n")
    write(scratch, "out/run_1/_SUCCESS", b"")
    write(scratch, "out/run_1/.part-r-00000.crc", b"\x00\x01")
    write(scratch, "out/run_2/part-r-00000", b"B\t+4\t0\n")
    got = sorted(tuple(r) for r in S.scan_job_output(spark, scratch, root=scratch).collect())
    assert got == [("out/run_1", "A\t1\t2\t3"), ("out/run_2", "B\t+4\t0")]


def summary(spark, rows):
    return spark.createDataFrame(rows, "phone string, up_flow bigint, down_flow bigint, total_flow bigint")


def test_write_tsv_is_plain_ordered_and_refuses_existing(spark, scratch):
    out = os.path.join(scratch, "out")
    df = summary(spark, [('a"b', 1, -2, -1), ("+86", 3, 4, 7), ("007", 0, 0, 0)])
    W.write_tsv(df, out)
    back = W.read_ordered_lines(spark, out).orderBy("position").collect()
    assert [r.value for r in back] == ["+86\t3\t4\t7", "007\t0\t0\t0", 'a"b\t1\t-2\t-1']
    with pytest.raises(Exception):
        W.write_tsv(df, out)


def test_write_tsv_rejects_tab_in_key_and_nulls(spark, scratch):
    with pytest.raises(PySparkException):
        W.write_tsv(summary(spark, [("a\tb", 1, 2, 3)]), os.path.join(scratch, "o1"))
    with pytest.raises(PySparkException):
        W.write_tsv(summary(spark, [("a", None, 2, 3)]), os.path.join(scratch, "o2"))


def test_ranking_order_across_many_part_files(spark, scratch):
    rows = [(f"p{i:05d}", i % 97, (i * 7) % 13, i % 97 + (i * 7) % 13) for i in range(3000)]
    out = os.path.join(scratch, "rank")
    W.write_ranking(summary(spark, rows).repartition(7), out)
    back = [r.value for r in W.read_ordered_lines(spark, out).orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (-r[3], r[0], r[1]))
    assert back == ["\t".join(str(x) for x in r) for r in want]


def test_bucketed_folders(spark, scratch):
    rows = [("13912345678", 1, 1, 2), ("13000000000", 2, 2, 4), ("+8613900000000", 5, 5, 10)]
    from pyspark.sql import functions as F
    from flowtally.functions.buckets import prefix_bucket

    out = os.path.join(scratch, "b")
    W.write_bucketed(summary(spark, rows).withColumn("bucket", prefix_bucket(F.col("phone"))), out)
    assert sorted(d for d in os.listdir(out) if not d.startswith(("_", "."))) == ["bucket=0", "bucket=3"]
    back = W.read_ordered_lines(spark, out, ["bucket"]).orderBy("bucket", "position").collect()
    assert [(r.bucket, r.position, r.value.split("\t")[0]) for r in back] == [
        (0, 1, "13000000000"), (0, 2, "13912345678"), (3, 1, "+8613900000000"),
    ]


LOGS = {
    "a.dat": "t\t13900000001\tx\t5\t5\t200\nt\t15000000002\t1\t2\t200\n",
    "b.dat": "t\t13900000001\tx\t1\t1\t200\nshort\n",
}


def make_logs(folder):
    for name, text in LOGS.items():
        write(folder, name, text.encode())
    return folder


def test_summarize_and_rank(spark, scratch):
    src = make_logs(os.path.join(scratch, "logs"))
    out, ranking = jobs.summarize_and_rank(spark, src, os.path.join(scratch, "out") + "/")
    assert ranking == os.path.join(scratch, "out_sorted")
    s = [r.value for r in W.read_ordered_lines(spark, out).orderBy("position").collect()]
    r = [r.value for r in W.read_ordered_lines(spark, ranking).orderBy("position").collect()]
    assert s == ["13900000001\t6\t6\t12", "15000000002\t1\t2\t3"]
    assert r == s
    with pytest.raises(FileExistsError):
        jobs.summarize_and_rank(spark, src, os.path.join(scratch, "out"))
    with pytest.raises(ValueError):
        jobs.summarize_and_rank(spark, src, "")


def test_bad_measure_fails_the_job(spark, scratch):
    src = os.path.join(scratch, "logs")
    write(src, "a.dat", b"t\t139\t1.5\t2\t200\n")
    with pytest.raises(PySparkException):
        jobs.summarize_and_rank(spark, src, os.path.join(scratch, "out"))


def test_resume_reuses_complete_summary_and_rebuilds_partial(spark, scratch):
    src = make_logs(os.path.join(scratch, "logs"))
    out = os.path.join(scratch, "out")
    jobs.summarize_and_rank(spark, src, out)
    # A complete summary is reused: changing the logs afterwards changes nothing.
    write(src, "c.dat", b"t\t18000000003\t9\t9\t200\n")
    ranking = out + "_sorted"
    before = sorted(os.listdir(ranking))
    jobs.resume_summarize_and_rank(spark, src, out)
    assert sorted(os.listdir(ranking)) == before
    # A summary folder without its success marker is set aside and rebuilt.
    out2 = os.path.join(scratch, "out2")
    write(out2, "part-00000", b"junk\n")
    jobs.resume_summarize_and_rank(spark, src, out2)
    s = [r.value for r in W.read_ordered_lines(spark, out2).orderBy("position").collect()]
    assert s == ["13900000001\t6\t6\t12", "15000000002\t1\t2\t3", "18000000003\t9\t9\t18"]
    r = [r.value for r in W.read_ordered_lines(spark, out2 + "_sorted").orderBy("position").collect()]
    assert r[0] == "18000000003\t9\t9\t18"
    assert any(n.startswith("out2.incomplete-") for n in os.listdir(scratch))


def test_rank_summary(spark, scratch):
    root = os.path.join(scratch, "out")
    write(root, "run_1_sorted/part-r-00000", b"A\t1\t2\t999\nB\t4\t0\nA\t5\t5\n")
    write(root, "run_1_sorted/_SUCCESS", b"")
    write(root, "run_2/bucket=0/part-r-00000", b"C\t+1\t1\n")
    write(root, "run_2/bucket=3/part-r-00000", b"D\t2\t1\n")
    write(root, "empty/_SUCCESS", b"")

    def ranked(name):
        ranking = jobs.rank_summary(spark, f"{root}/{name}", f"{root}/{name}/")
        assert ranking == f"{root}/{name}_sort"
        return [r.value for r in W.read_ordered_lines(spark, ranking).orderBy("position").collect()]

    assert ranked("run_1_sorted") == ["A\t5\t5\t10", "B\t4\t0\t4", "A\t1\t2\t3"]
    assert ranked("run_2") == ["D\t2\t1\t3", "C\t1\t1\t2"]
    assert ranked("empty") == []
    with pytest.raises(FileExistsError):
        ranked("run_2")


def _brute_positions(data: bytes):
    out, start, i, n = [], 0, 0, len(data)
    while i < n:
        if data[i] in (10, 13):
            end = i
            i += 2 if data[i] == 13 and i + 1 < n and data[i + 1] == 10 else 1
            out.append((start, data[start:end].decode("utf-8")))
            start = i
        else:
            i += 1
    if start < n:
        out.append((start, data[start:].decode("utf-8")))
    return out


def test_packing_caps_read_tasks_at_256_mib(spark, scratch):
    write(scratch, "a.dat", b"x\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1g")
        S.scan_small_files(spark, scratch)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(256 * 1024 * 1024)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64m")
        S.scan_small_files(spark, scratch)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_command_line(spark, scratch):
    from flowtally.__main__ import main

    src = make_logs(os.path.join(scratch, "logs"))
    out = os.path.join(scratch, "out")
    assert main(["summarize-and-rank", src, out], spark=spark) == 0
    r = [x.value for x in W.read_ordered_lines(spark, out + "_sorted").orderBy("position").collect()]
    assert r == ["13900000001\t6\t6\t12", "15000000002\t1\t2\t3"]
    with pytest.raises(SystemExit):
        main(["summarize-and-rank", src], spark=spark)
    with pytest.raises(FileExistsError):
        main(["summarize-and-rank", src, out], spark=spark)


def test_resume_bucketed_rebuilds_unfinished_buckets(spark, scratch):
    src = make_logs(os.path.join(scratch, "logs"))
    out = os.path.join(scratch, "out")
    # An unfinished bucketed summary: one bucket folder, no success marker.
    write(out, "bucket=0/part-00000.txt", b"13900000001\t1\t1\t2\n")
    jobs.resume_summarize_and_rank(spark, src, out, bucketed=True)
    back = W.read_ordered_lines(spark, out, ["bucket"]).orderBy("bucket", "position").collect()
    assert [(r.bucket, r.value) for r in back] == [
        (0, "13900000001\t6\t6\t12"), (1, "15000000002\t1\t2\t3")]
    ranking = [r.value for r in W.read_ordered_lines(spark, out + "_sorted").orderBy("position").collect()]
    assert ranking == ["13900000001\t6\t6\t12", "15000000002\t1\t2\t3"]


def test_phones_that_begin_with_a_mark_survive_reading_back(spark, scratch):
    # Made-up phones; a U+FEFF inside a line is part of the text.
    phones = ["﻿13900000001", "﻿15000000002", "﻿"]
    lines = "".join(f"1\t{p}\t{k}\t5\t200\n" for k, p in enumerate(phones))
    write(scratch, "in/log.dat", ("﻿" + lines).encode())
    out, ranking = jobs.summarize_and_rank(spark, f"{scratch}/in", f"{scratch}/out")
    for folder in (out, ranking):
        back = W.parse_summary_text(W.read_ordered_lines(spark, folder)).collect()
        assert sorted(r.phone for r in back) == sorted(phones)
    stored = [f"{p}\t{k}\t5\t{k + 5}" for k, p in enumerate(phones)]
    assert sorted(r.value for r in S.scan_job_output(spark, [out]).collect()) == sorted(stored)
    ranked = jobs.rank_summary(spark, out, f"{scratch}/again")
    assert sorted(r.value for r in S.written_lines(spark, ranked).collect()) == sorted(stored)
    # Files of other tools: without a final line end, with other line ends, compressed.
    write(scratch, "old/run/part-1", "﻿1\t2\t3\r\n4\t5\t6\n7\t8\t9".encode())
    write(scratch, "old/run/part-2.gz", gzip.compress(b"a\t2\t3\rb\t5\t6\n"))
    old = S.scan_job_output(spark, f"{scratch}/old", root=f"{scratch}/old").collect()
    assert sorted(tuple(r) for r in old) == [("run", v) for v in ("4\t5\t6", "7\t8\t9", "a\t2\t3", "b\t5\t6", "﻿1\t2\t3")]
