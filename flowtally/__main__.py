"""Command line for the end-to-end jobs, for use with ``spark-submit``.

    python -m flowtally summarize-and-rank IN OUT [--bucketed]
    python -m flowtally resume IN OUT [--bucketed]
    python -m flowtally rank-summary IN OUT
    python -m flowtally summarize-compressed IN OUT

Each command needs both an input and an output path and exits with a non-zero
status when a job fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from flowtally.plans import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="flowtally", description="Subscriber traffic jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    for name, help_text in [
        ("summarize-and-rank", "total traffic per phone into OUT, ranking into OUT_sorted"),
        ("resume", "finish an interrupted summarize-and-rank run"),
        ("rank-summary", "rank the summary folder IN into OUT_sort"),
        ("summarize-compressed", "summary of plain and compressed logs into OUT"),
    ]:
        c = sub.add_parser(name, help=help_text)
        c.add_argument("input")
        c.add_argument("output")
        if name in ("summarize-and-rank", "resume"):
            c.add_argument("--bucketed", action="store_true", help="split the summary by phone prefix")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"flowtally {args.command}").getOrCreate()
    if args.command == "summarize-and-rank":
        out = jobs.summarize_and_rank(spark, args.input, args.output, bucketed=args.bucketed)
    elif args.command == "resume":
        out = jobs.resume_summarize_and_rank(spark, args.input, args.output, bucketed=args.bucketed)
    elif args.command == "rank-summary":
        out = jobs.rank_summary(spark, args.input, args.output)
    else:
        jobs.summarize_compressed_logs(spark, args.input, args.output)
        out = args.output
    print(out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
