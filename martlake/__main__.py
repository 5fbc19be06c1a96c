"""Command line: run the pipeline stages on a session built from spark-submit.

    spark-submit -m martlake full-refresh --delivery DIR --lake DIR --prefix shop --date 2024-07-01
    python -m martlake conform --lake DIR --prefix shop
"""

from __future__ import annotations

import argparse
import datetime as dt

from martlake.plans import jobs
from martlake.session import build_session
from martlake.sources.storage import Lake


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlake")
    parser.add_argument("stage", choices=["ingest", "conform", "transform", "full-refresh"])
    parser.add_argument("--delivery", help="folder holding the delivered CSV files")
    parser.add_argument("--lake", required=True, help="root folder of the stored layers")
    parser.add_argument("--prefix", default="shop", help="dataset prefix of table names")
    parser.add_argument("--date", default=dt.date.today().isoformat(), help="load date")
    parser.add_argument("--buckets", type=int, default=0,
                        help="bucket order-keyed conformed tables on order_id")
    args = parser.parse_args(argv)

    spark = build_session("martlake")
    lake = Lake(args.lake, buckets=args.buckets, catalog_prefix=args.prefix)
    if args.stage in ("ingest", "full-refresh") and not args.delivery:
        parser.error("--delivery is required for this stage")
    if args.stage == "ingest":
        out = jobs.ingest_job(spark, args.delivery, lake, args.prefix, args.date)
    elif args.stage == "conform":
        out = jobs.conform_job(spark, jobs.landed_tables(spark, lake, args.prefix), lake)
    elif args.stage == "transform":
        out = jobs.transform_job(spark, lake, args.prefix)
    else:
        out = jobs.full_refresh(spark, args.delivery, lake, args.prefix, args.date)
    out.show(100, truncate=False)


if __name__ == "__main__":
    main()
