"""Command line: run the reporting job or print one report.

    python -m salesdeck run --exports /data/exports --out /data/reporting
    python -m salesdeck show kpi_summary --exports /data/exports

``run`` reads the six exports (schema-checked before anything is written) and
publishes the clean and master layers, the report CSVs, the quality counters and the
dashboard document as one committed run under ``--out``. ``show`` prints any job of
``salesdeck.plans.jobs`` for a quick look.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesdeck.plans import jobs, reporting


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesdeck")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="publish layers, reports, counters and the dashboard document")
    run.add_argument("--exports", required=True, help="folder of <export>.parquet tables")
    run.add_argument("--out", required=True, help="output root; each run is committed under it")
    show = sub.add_parser("show", help="print one job's result")
    show.add_argument("job", help="a job name, such as kpi_summary or channel_performance")
    show.add_argument("--exports", required=True, help="folder of <export>.parquet tables")
    show.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("salesdeck").getOrCreate()
    if args.command == "run":
        run_dir, _ = reporting.run_reporting_to(spark, args.exports, args.out)
        print(run_dir)
        return 0
    job = getattr(jobs, args.job, None) or getattr(reporting, args.job, None)
    if job is None:
        parser.error(f"unknown job {args.job}")
    job(spark, args.exports).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
