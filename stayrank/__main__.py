"""Command line: run the staged build, or one query, on a cluster.

    spark-submit -m stayrank build --sources S --out O [--as-of 2020-09-08] [--seed N] [--build-id ID]
    spark-submit -m stayrank query NAME --sources S --out O
    spark-submit -m stayrank search|lowest-price --build O --key K --page P --out J
    spark-submit -m stayrank top-provinces --build O --page P --out J

The session comes from spark-submit (master, resources, checkpoint folder);
nothing here sets a master.  A query's result is written as Parquet to
``--out``; it is never collected.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from stayrank import streaming
from stayrank.config import RankConfig
from stayrank.plans import jobs
from stayrank.plans.serve import ServingTables


def _queries() -> dict:
    found = {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == jobs.__name__ and not n.startswith("_")
             and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"]}
    found.update({n: getattr(streaming, n) for n in streaming.__all__})
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stayrank")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="run the four build stages")
    build.add_argument("--sources", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--as-of", type=dt.date.fromisoformat)
    build.add_argument("--seed", type=int)
    build.add_argument("--build-id")
    query = sub.add_parser("query", help="run one query and write its result")
    for p in (build, query):
        p.add_argument("--set", action="append", default=[], metavar="FIELD=VALUE",
                       help="override a RankConfig field, e.g. --set clusters=50")
    query.add_argument("name", choices=sorted(_queries()))
    query.add_argument("--sources", required=True)
    query.add_argument("--out", required=True)
    for name in ("search", "lowest-price", "top-provinces"):
        serve = sub.add_parser(name, help=f"{name} over a stored build, written as JSON lines")
        serve.add_argument("--build", required=True)
        serve.add_argument("--build-id")
        serve.add_argument("--page", type=int, default=1)
        serve.add_argument("--out", required=True)
        if name != "top-provinces":
            serve.add_argument("--key", required=True)
    args = parser.parse_args(argv)

    settings = dict(item.split("=", 1) for item in getattr(args, "set", []))
    cfg = RankConfig().with_settings(settings)
    spark = SparkSession.builder.appName(f"stayrank-{args.command}").getOrCreate()
    if args.command == "build":
        jobs.full_build(spark, args.sources, cfg=cfg, out_dir=args.out, as_of=args.as_of, seed=args.seed,
                        build_id=args.build_id)
    elif args.command == "query":
        _queries()[args.name](spark, args.sources, cfg=cfg).write.mode("overwrite").parquet(args.out)
    else:
        tables = ServingTables.load(spark, args.build, args.build_id)
        if args.command == "search":
            tables.search_json(args.key, args.page, args.out)
        elif args.command == "lowest-price":
            tables.lowest_price_json(args.key, args.page, args.out)
        else:
            tables.top_provinces_json(args.page, args.out)


if __name__ == "__main__":
    main()
