"""Command line: run one named job over a feed folder and show or save its result.

    python -m possum <job> <feed_dir> [--out PATH] [--rows N]

``<job>`` is any function of ``possum.plans.jobs`` (for example ``load_pos_tables``,
``refresh_collections`` or ``top_customer``). With ``--out`` the result is written as Parquet
to a new folder; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from possum.plans import jobs
from possum.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="possum", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("feed_dir")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    run = getattr(jobs, args.job, None)
    if run is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    builder = SparkSession.builder.appName(f"possum-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = run(spark, args.feed_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
