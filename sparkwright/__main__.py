"""Run one job from the command line.

    python -m sparkwright plans.movies.monthly_sentiment_high /data/tables --show 20
    python -m sparkwright plans.incidents.top_addresses /data/tables --out /shared/reports/top --format json

The job is named by its module path under ``sparkwright`` and function name; it is called
as ``job(spark, data_dir)``. With ``--out`` the result is written (Parquet by default),
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from sparkwright.session import build_session


def resolve(name: str):
    module_name, _, function_name = name.rpartition(".")
    module = importlib.import_module(f"sparkwright.{module_name}")
    return getattr(module, function_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sparkwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under sparkwright, e.g. plans.movies.user_count")
    parser.add_argument("data_dir", help="folder holding one Parquet file or folder per raw table")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]", help="Spark master; 'launcher' leaves it to spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(None if args.master == "launcher" else args.master)
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
