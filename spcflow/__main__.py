"""Run one report job and write its result as Parquet.

    python -m spcflow plans.machine_health.machine_health /data/spc /data/reports/health \
        --as-of "2024-04-01 00:00:00" --param hours=6

The first argument names a ``*_job`` function as ``<module>.<report>`` under
``spcflow`` (``_job`` is added). Extra ``--param key=value`` pairs pass to the job
as integers when they look like integers, else as text.
"""

from __future__ import annotations

import argparse
import importlib

from spcflow.session import build_session


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m spcflow")
    ap.add_argument("job", help="for example plans.signals.control_limits")
    ap.add_argument("root", help="folder holding <table>.parquet")
    ap.add_argument("out", help="output folder (must not exist)")
    ap.add_argument("--as-of", dest="as_of")
    ap.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    args = ap.parse_args(argv)
    module_name, _, report = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"spcflow.{module_name}"), f"{report}_job")
    params = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in params.items()}
    if args.as_of:
        kwargs["as_of"] = args.as_of
    spark = build_session(f"spcflow-{report}")
    job(spark, args.root, **kwargs).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
