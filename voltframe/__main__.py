"""Run one job from the command line.

    python -m voltframe <job> <data-folder> [--out PATH] [--show N] [--master URL]

``job`` is a job name such as ``feature_table`` or ``monitor_report``; the
result is written as Parquet to ``--out`` (replacing it) or shown.
"""

from __future__ import annotations

import argparse
import sys

from voltframe.plans import (
    analytics,
    backfill_tables,
    cycle,
    entities,
    extract,
    features,
    market_models,
    monitoring,
    quality,
    raw_files,
    refresh,
    requests,
    sampling_jobs,
    scoring,
    series_jobs,
    training,
    tuning_records,
)
from voltframe.session import build_session
from voltframe.streaming import series as stream_series
from voltframe.streaming import serving as stream_serving

MODULES = (features, series_jobs, quality, analytics, extract, backfill_tables, refresh, raw_files, entities, requests,
           sampling_jobs, tuning_records, monitoring, training, market_models, cycle, scoring, stream_series, stream_serving)


def find_job(name: str):
    """The ``(spark, root)`` job function called ``name``."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="voltframe")
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
