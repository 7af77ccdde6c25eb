"""Command line: run one stage of the audit, or all of it, for customers or accounts.

    python -m cutover audit     --tables <folder> --out <folder> --entity account [--database db]
    python -m cutover extract   --tables <folder> --out <folder> --entity customer
    python -m cutover transform --tables <folder> --out <folder> --entity account [--files 200] [--keep-rows] [--code-map <path>]
    python -m cutover query     --tables <folder> --out <folder> --name unmapped_codes

``--tables`` holds the migration's tables as ``<name>.parquet``. The session is
taken from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cutover", description=__doc__.split("\n")[0])
    parser.add_argument(
        "stage",
        choices=["audit", "extract", "transform", "query"],
        help="audit: all stages and reports; extract: the split; transform: the expected rows; query: one named job",
    )
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    parser.add_argument("--out", required=True, help="folder to write results under")
    parser.add_argument("--entity", choices=["customer", "account"], default="account")
    parser.add_argument("--database", help="catalog database to publish reports into")
    parser.add_argument("--files", type=int, help="fixed number of output files for the transform stage")
    parser.add_argument("--keep-rows", action="store_true", help="fail the transform if a lookup would multiply rows")
    parser.add_argument("--code-map", help="Parquet code map to use in place of the one among the tables")
    parser.add_argument("--name", help="job name from cutover.plans.queries, for the query stage")
    args = parser.parse_args(argv)

    from cutover.plans import audit, extract, queries
    from cutover.sources.sinks import write_dataset
    from cutover.sources.tables import TableSet

    spark = SparkSession.builder.appName(f"cutover-{args.stage}").getOrCreate()
    tables = TableSet(spark, args.tables, {"code_map": args.code_map} if args.code_map else None)
    out = args.out.rstrip("/")
    if args.stage == "audit":
        run = audit.run_account_audit if args.entity == "account" else audit.run_customer_audit
        run(tables, out, args.database)
    elif args.stage == "extract":
        if args.entity == "account":
            extract.run_account_extract(tables, f"{out}/split", f"{out}/in_scope")
        else:
            extract.run_customer_extract(tables, f"{out}/split")
    elif args.stage == "transform":
        run = audit.run_account_transform if args.entity == "account" else audit.run_customer_transform
        run(tables, f"{out}/expected", args.files, args.keep_rows)
    else:
        if not args.name or not hasattr(queries, args.name):
            parser.error("--name must be a job of cutover.plans.queries")
        write_dataset(getattr(queries, args.name)(spark, args.tables), f"{out}/{args.name}")


if __name__ == "__main__":
    main()
