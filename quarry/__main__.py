"""Run one batch job from the command line.

    python -m quarry busiest_airports /data/tables --show 20
    spark-submit --py-files quarry.zip quarry/__main__.py motel_best_bids /data/tables --out /data/reports/best

The job's result is written as Parquet to ``--out`` (or shown with
``--show``). Jobs are looked up by name in the ``quarry.plans`` modules.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("bids", "ads", "flights", "weblogs", "text", "sensors", "weather")


def jobs() -> dict:
    """Every ``(spark, root)`` job of the plan modules, by name."""
    found = {}
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"quarry.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="quarry", description="Run one quarry job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    from quarry.session import build_session
    spark = build_session(f"quarry-{args.job}")
    result = known[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
