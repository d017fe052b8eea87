"""Command line: list the warehouse jobs, or run one over a folder of source extracts.

    python -m vaultkit list
    python -m vaultkit run satellite_history /data/extracts --show 20
    python -m vaultkit run load_declared_model /data/extracts --model model.json
    python -m vaultkit run hub_unique /data/extracts --out /warehouse/exports/hub_unique

``--master`` picks a local master for trying things out; on a cluster, submit
with ``spark-submit -m vaultkit.cli`` and leave it unset.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from vaultkit.plans import audit_jobs, enterprise, history_jobs, link_jobs, staging_jobs, storage_jobs, stream_jobs

JOB_MODULES = (staging_jobs, link_jobs, history_jobs, audit_jobs, storage_jobs, enterprise, stream_jobs)


def jobs() -> dict:
    """Every public job: a function defined in a job module taking (spark, source_dir, ...)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vaultkit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--out", help="write the result here as gzip Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--model", help="a JSON model description (for load_declared_model)")
    run.add_argument("--load-ts", help="the run's load time, e.g. 2025-02-01 00:00:00")
    run.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; try 'list'")

    from vaultkit.session import local_session

    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"vaultkit {args.job}").getOrCreate()
    fn = registry[args.job]
    kwargs = {}
    accepted = inspect.signature(fn).parameters
    if args.model and "description" in accepted:
        with open(args.model) as fh:
            kwargs["description"] = json.load(fh)
    if args.load_ts and "load_ts" in accepted:
        kwargs["load_ts"] = args.load_ts
    result = fn(spark, args.source_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").option("compression", "gzip").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
