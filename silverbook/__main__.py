"""Command line: run the silver load or any job and write its result.

    python -m silverbook load-landed --data DIR --store ROOT [--release 2024]
    python -m silverbook load-workbooks --folder DIR --store ROOT
    python -m silverbook run JOB --data DIR --out PATH

``--master`` and repeated ``--conf key=value`` set up the Spark session; on
a cluster, pass ``--conf spark.checkpoint.dir=<shared folder>``.
"""

from __future__ import annotations

import argparse
import sys


def _session(args):
    from silverbook.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    return build_session(args.master, "silverbook", conf)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="silverbook", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value (repeatable)")
    sub = parser.add_subparsers(dest="command", required=True)

    landed = sub.add_parser("load-landed", help="load one edition of landed rows into the silver tables")
    landed.add_argument("--data", required=True, help="folder with sheet_rows.parquet and release_manifest.parquet")
    landed.add_argument("--store", required=True, help="root folder of the durable tables")
    landed.add_argument("--release", type=int, default=2024)

    books = sub.add_parser("load-workbooks", help="load a folder of xlsx workbooks into the silver tables")
    books.add_argument("--folder", required=True, help="landing folder of .xlsx files (searched recursively)")
    books.add_argument("--store", required=True, help="root folder of the durable tables")

    run = sub.add_parser("run", help="run one job over a data folder and write its result as Parquet")
    run.add_argument("job", help="name of a function in silverbook.jobs")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = _session(args)
    if args.command == "load-landed":
        from silverbook import jobs

        counts = jobs.silver_load_from_bronze(spark, args.data, args.release, args.store).groupBy("table_name").count()
    elif args.command == "load-workbooks":
        from silverbook.plans.silver import load_silver_from_workbooks
        from silverbook.sources.sinks import TableStore
        from silverbook.sources.workbooks import read_workbook_folder

        tables = load_silver_from_workbooks(spark, read_workbook_folder(spark, args.folder), TableStore(spark, args.store))
        counts = tables.tagged().groupBy("table_name").count()
    else:
        from silverbook import jobs

        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job}")
        job(spark, args.data).write.mode("errorifexists").parquet(args.out)
        counts = spark.read.parquet(args.out).groupBy().count()
    for row in counts.collect():
        print(*row, sep="\t")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
