"""Command line: capture a keyword into an archive, or report on an archive.

    python -m postlens.cli capture <lines folder> <keyword> <archive> <checkpoint> [--interval 1 second]
    python -m postlens.cli report <archive> <result folder> [--input-format parquet|json]

``capture`` keeps running (processing-time trigger) until stopped, or drains
what is there and stops with ``--once``; restarting with the same archive and
checkpoint resumes without losing or repeating a post.  ``report`` writes the
five rankings, one folder each, into a new or empty result folder.
"""

from __future__ import annotations

import argparse

from postlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postlens")
    sub = parser.add_subparsers(dest="command", required=True)
    cap = sub.add_parser("capture", help="capture posts matching a keyword into an archive")
    cap.add_argument("lines")
    cap.add_argument("keyword")
    cap.add_argument("archive")
    cap.add_argument("checkpoint")
    cap.add_argument("--interval", default="1 second")
    cap.add_argument("--once", action="store_true")
    rep = sub.add_parser("report", help="write the five rankings of an archive")
    rep.add_argument("archive")
    rep.add_argument("results")
    rep.add_argument("--input-format", choices=["parquet", "json"], default="parquet")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "capture":
        from postlens.streaming import capture

        trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
        lines = capture.stream_line_files(spark, args.lines)
        capture.capture_run(spark, lines, args.keyword, args.archive, args.checkpoint, trigger=trigger)
    else:
        from postlens.plans.report import report_from_location

        report_from_location(spark, args.archive, args.results, args.input_format).show(60, truncate=False)


if __name__ == "__main__":
    main()
