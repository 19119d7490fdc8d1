"""Run one job from the command line.

    python -m fleetlake telemetry_vehicle_counts /data/tables --output /data/out/vehicle_counts
    spark-submit --py-files fleetlake.zip fleetlake/__main__.py telemetry_day_count /data/tables \
        "st=2025-03-10 00:00:00" "et=2025-03-11 00:00:00"

Jobs are the functions of :mod:`fleetlake.plans` that take ``(spark,
data_dir, ...)``; extra ``name=value`` arguments become keyword parameters
(numbers are passed as ``int``). With ``--output`` the result is written as
Parquet by the executors; otherwise a few rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlake.plans import cells, kv, messages, telemetry, text, vehicles

_MODULES = (telemetry, vehicles, cells, messages, kv, text)


def jobs() -> dict:
    """Every runnable job by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:1] == ["spark"] and len(params) >= 2:
                    found[name] = fn
    return found


def _value(text: str):
    return int(text) if text.lstrip("+-").isdigit() else text


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="fleetlake", description="Run one fleetlake job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("path", help="folder holding the tables (a text file for text_word_count)")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    kwargs = {}
    for item in args.params:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"parameter {item!r} is not name=value")
        kwargs[name] = _value(value)

    from fleetlake.session import builder

    spark = builder(f"fleetlake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.path, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
