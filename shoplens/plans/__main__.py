"""Run one job from the command line.

    python -m shoplens.plans JOB TABLES [--arg NAME=VALUE ...] [--out PATH] [--show N]

``TABLES`` is a folder holding ``NAME.parquet`` per table. The result is
written to ``--out`` as Parquet (replacing it) or printed with ``--show``.
Under spark-submit, pass this file's module with ``--py-files`` holding
the package.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens.plans import files, history, marketing, reports, streams
from shoplens.session import build_session


def jobs() -> dict:
    """Every ``(spark, tables)`` job of the plans modules, by name."""
    found = {}
    for module in (reports, files, streams, history, marketing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "tables"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def _parameter(text: str) -> tuple[str, object]:
    """``name=value`` with integer values as ints."""
    name, _, value = text.partition("=")
    try:
        return name, int(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m shoplens.plans", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(known), metavar="JOB", help="job name: " + ", ".join(sorted(known)))
    parser.add_argument("tables", help="folder holding NAME.parquet per table, or catalog:DB")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, for example shop_id=1198 or grain=2; repeatable")
    args = parser.parse_args(argv)
    params = dict(_parameter(text) for text in args.arg)
    unknown = set(params) - set(inspect.signature(known[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no parameter {', '.join(sorted(unknown))}")
    spark = build_session(f"shoplens-{args.job}")
    result = known[args.job](spark, args.tables, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
