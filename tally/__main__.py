"""Command line: ``python -m tally <job> ...``.

Jobs:

* ``word-count MASTER INPUT [--keyword K ...]`` - the five keyword-count forms over the text
  files at INPUT, printed side by side; MASTER is the cluster address (``local[4]``, ``yarn``...).
* ``city-score-report --input DIR --output DIR [--country C] [--master M]`` - export files in,
  one sorted tab-separated score file out; prints the number of records read.
* ``export-load --lines PATH --table DIR [--master M]`` - bind a Parquet table of export lines
  and write the typed records to DIR (replacing an earlier load) and rejected files beside it.
* ``keyword-stream --landing DIR --output DIR --checkpoint DIR [--keyword K ...] [--once]`` -
  keep keyword counts current as Parquet line files land; ``--once`` takes what is there and stops.
* ``export-stream --landing DIR --table DIR --rejected DIR --checkpoint DIR [--once]`` - load
  export files into the typed table as they land, each exactly once.
* ``keyword-hourly --landing DIR --output DIR --checkpoint DIR [--keyword K ...] [--once]`` -
  keyword counts per UTC hour of file arrival.
* ``city-score-stream --landing DIR --output DIR --work DIR --checkpoint DIR [--country C] [--once]``
  - keep one country's city score current as export files land.

The four streams take ``--plain-text`` when the landing files are text or tab-separated files themselves.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _session(master: str | None, name: str) -> SparkSession:
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally")
    jobs = parser.add_subparsers(dest="job", required=True)

    wc = jobs.add_parser("word-count", help="run the five keyword-count forms on text files")
    wc.add_argument("master", help="cluster address, e.g. local[4]")
    wc.add_argument("input", help="text file or folder of text files")
    wc.add_argument("--keyword", action="append", dest="keywords", help="keyword to count (repeatable)")

    report = jobs.add_parser("city-score-report", help="score one country's cities from export files")
    report.add_argument("--input", required=True, help="folder of tab-separated export files")
    report.add_argument("--output", required=True, help="folder to replace with the score file")
    report.add_argument("--country", default="United States")
    report.add_argument("--master", default=None)

    load = jobs.add_parser("export-load", help="load export lines into the typed table")
    load.add_argument("--lines", required=True, help="Parquet table of export lines")
    load.add_argument("--table", required=True, help="folder of the typed table")
    load.add_argument("--master", default=None)

    ks = jobs.add_parser("keyword-stream", help="keep keyword counts current as line files land")
    ks.add_argument("--landing", required=True)
    ks.add_argument("--output", required=True)
    ks.add_argument("--checkpoint", required=True)
    ks.add_argument("--keyword", action="append", dest="keywords")
    ks.add_argument("--plain-text", action="store_true", help="the landing files are plain text, not Parquet")
    ks.add_argument("--once", action="store_true", help="process the files present, then stop")
    ks.add_argument("--master", default=None)

    es = jobs.add_parser("export-stream", help="load export files into the typed table as they land")
    es.add_argument("--landing", required=True)
    es.add_argument("--table", required=True)
    es.add_argument("--rejected", required=True)
    es.add_argument("--checkpoint", required=True)
    es.add_argument("--plain-text", action="store_true", help="the landing files are plain text, not Parquet")
    es.add_argument("--once", action="store_true", help="process the files present, then stop")
    es.add_argument("--master", default=None)

    kh = jobs.add_parser("keyword-hourly", help="keyword counts per hour of file arrival")
    kh.add_argument("--landing", required=True)
    kh.add_argument("--output", required=True)
    kh.add_argument("--checkpoint", required=True)
    kh.add_argument("--keyword", action="append", dest="keywords")
    kh.add_argument("--plain-text", action="store_true", help="the landing files are plain text, not Parquet")
    kh.add_argument("--once", action="store_true", help="process the files present, then stop")
    kh.add_argument("--master", default=None)

    cs = jobs.add_parser("city-score-stream", help="keep a country's city score current as exports land")
    cs.add_argument("--landing", required=True)
    cs.add_argument("--output", required=True)
    cs.add_argument("--work", required=True, help="folder for the running totals")
    cs.add_argument("--checkpoint", required=True)
    cs.add_argument("--country", default="United States")
    cs.add_argument("--plain-text", action="store_true", help="the landing files are plain text, not Parquet")
    cs.add_argument("--once", action="store_true", help="process the files present, then stop")
    cs.add_argument("--master", default=None)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")

    if args.job == "word-count":
        from tally.plans.text import DEFAULT_KEYWORDS, run_all_forms
        from tally.sources.text import read_lines

        spark = _session(args.master, "tally-word-count")
        result = run_all_forms(spark, read_lines(spark, args.input), args.keywords or DEFAULT_KEYWORDS)
        result.orderBy("form", "word").show(truncate=False)
    elif args.job == "city-score-report":
        from tally.plans.exports import city_score_report

        spark = _session(args.master, "tally-city-score-report")
        city_score_report(spark, args.input, args.output, args.country).show(10, truncate=False)
    elif args.job == "export-load":
        from tally.plans.exports import load_exports

        spark = _session(args.master, "tally-export-load")
        table, rejected = load_exports(spark, spark.read.parquet(args.lines), args.table)
        logging.getLogger("tally").info("records loaded: %d", table.count())
        rejected.show(truncate=False)
    elif args.job == "keyword-stream":
        from tally.operators.keywords import DEFAULT_KEYWORDS
        from tally.streaming.keywords import keyword_count_stream

        spark = _session(args.master, "tally-keyword-stream")
        query = keyword_count_stream(
            spark, args.landing, args.output, args.checkpoint, args.keywords or DEFAULT_KEYWORDS,
            files_per_batch=None, available_now=args.once, plain_text=args.plain_text,
        )
        query.awaitTermination()
    elif args.job == "keyword-hourly":
        from tally.operators.keywords import DEFAULT_KEYWORDS
        from tally.streaming.keywords import keyword_count_hourly

        spark = _session(args.master, "tally-keyword-hourly")
        query = keyword_count_hourly(
            spark, args.landing, args.output, args.checkpoint, args.keywords or DEFAULT_KEYWORDS,
            files_per_batch=None, available_now=args.once, plain_text=args.plain_text,
        )
        query.awaitTermination()
    elif args.job == "city-score-stream":
        from tally.streaming.exports import city_score_stream

        spark = _session(args.master, "tally-city-score-stream")
        query = city_score_stream(
            spark, args.landing, args.output, args.work, args.checkpoint, args.country,
            files_per_batch=None, available_now=args.once, plain_text=args.plain_text,
        )
        query.awaitTermination()
    else:
        from tally.streaming.exports import export_ingest_stream

        spark = _session(args.master, "tally-export-stream")
        query = export_ingest_stream(
            spark, args.landing, args.table, args.rejected, args.checkpoint,
            files_per_batch=None, available_now=args.once, plain_text=args.plain_text,
        )
        query.awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
