"""Run a job from the command line: ``python -m ticklake <job> <base> [options]``."""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ticklake import jobs
from ticklake.session import configure, local_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
    )


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False, "none": None}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ticklake", description=__doc__)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base", nargs="?", help="folder holding the feed's <table>.parquet files")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--out", help="write the result as Parquet here (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--local-cores", default=None, help="run on a local session with this many cores ('*' for all)")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.base:
        parser.error("unknown job or missing base folder; see 'python -m ticklake list'")
    params = dict(p.split("=", 1) for p in args.param)
    if args.local_cores:
        spark = local_session(cores=args.local_cores)
    else:
        # Under spark-submit this is the cluster's session.
        spark = configure(SparkSession.builder.appName("ticklake").getOrCreate())
    result = getattr(jobs, args.job)(spark, args.base, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
