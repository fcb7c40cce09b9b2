"""Command line: run the path-to-path jobs.

    python -m lexicount ranked-count INPUT OUTPUT
    python -m lexicount plain-count INPUT OUTPUT
    python -m lexicount bucket-count INPUT OUTPUT [--buckets N]
    python -m lexicount top-n INPUT [--n N] [--output OUTPUT]
    python -m lexicount generate OUTPUT [--lines N] [--seed S]

INPUT is a file, a folder, a glob or comma-separated paths of text files;
with ``--text-column COL`` it names Parquet tables whose COL holds texts,
which are split into lines first.  The session
comes from ``spark-submit`` or the environment (``--master`` picks one).
"""

from __future__ import annotations

import argparse
import sys

from lexicount.plans import jobs
from lexicount.session import build_session
from lexicount.sources.text import read_table_text_lines


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lexicount", description="Word-frequency jobs on Spark.")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    p.add_argument("--text-column", default=None, help="read INPUT as Parquet tables and split this column into lines")
    sub = p.add_subparsers(dest="command", required=True)
    for name, help_text in [
        ("ranked-count", "count space- or comma-separated words, most frequent first, as (cnt,word) lines"),
        ("plain-count", "count space-separated words, unordered, as (cnt,word) lines"),
    ]:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("input")
        s.add_argument("output")
    s = sub.add_parser("bucket-count", help="count words into hash buckets of word<TAB>cnt lines")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--buckets", type=int, default=2)
    s = sub.add_parser("top-n", help="report the N highest distinct frequencies, lowest first")
    s.add_argument("input")
    s.add_argument("--n", type=int, default=10)
    s.add_argument("--output", default=None)
    s = sub.add_parser("generate", help="append seeded random lines to a folder")
    s.add_argument("output")
    s.add_argument("--lines", type=int, default=5)
    s.add_argument("--seed", type=int, default=0)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(args.master)
    lines = None
    if args.text_column and args.command != "generate":
        lines = read_table_text_lines(spark, args.input, args.text_column)
    if args.command == "ranked-count":
        jobs.ranked_word_count(spark, args.input, args.output, lines=lines)
    elif args.command == "plain-count":
        jobs.plain_word_count(spark, args.input, args.output, lines=lines)
    elif args.command == "bucket-count":
        jobs.bucketed_word_count(spark, args.input, args.output, n=args.buckets, lines=lines)
    elif args.command == "top-n":
        report = jobs.top_n_job(spark, args.input, n=args.n, output=args.output, lines=lines)
        if args.output is None:
            # A report holds at most N rows, so printing it from the driver is bounded.
            for row in report.orderBy("pos").toLocalIterator():
                print(row["line"])
    elif args.command == "generate":
        jobs.generate_corpus_files(spark, args.output, n_lines=args.lines, seed=args.seed)
    return 0


if __name__ == "__main__":
    sys.exit(main())
