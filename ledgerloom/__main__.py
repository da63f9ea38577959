"""Run one named job from the command line.

    python -m ledgerloom financial_report /data/ledger --param month=2024-03 --out /data/out/report

Parameters are passed as ``--param name=value`` (numbers and true/false are
converted).  Without ``--out`` the first rows are printed; with it the
result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerloom.plans import jobs
from ledgerloom.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _value(text: str):
    lowered = text.lower()
    if lowered in ("true", "false"):
        return lowered == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerloom", description="Run a ledgerloom job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, app_name=f"ledgerloom-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
