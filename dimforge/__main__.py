"""Run one job from the command line: ``python -m dimforge JOB ROOT [--out PATH] [--show N]``.

``ROOT`` is the folder holding the input tables.  The result is shown, or
written as Parquet to ``--out``.  State goes to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from dimforge.plans import activity, actors, attribution, experiments, forecasts, games, graph, growth, identity, matches, players, transitions, web, website_fact
from dimforge.streaming import jobs as streaming

MODULES = [activity, actors, attribution, experiments, forecasts, games, graph, growth, identity, matches, players, transitions, web, website_fact, streaming]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m dimforge")
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"dimforge-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    df = find_job(args.job)(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
