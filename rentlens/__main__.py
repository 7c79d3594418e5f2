"""Run one job against a folder of stored tables and write its result.

    python -m rentlens <job> <table folder> <output folder> [--format parquet|json|csv] [--set name=value ...]

``<job>`` is any function ``(spark, folder)`` of the modules in
:mod:`rentlens.plans`, for example ``market.avg_price_by_region`` or
``recommend.recommend_similar``.  ``--set`` passes further parameters of the job, such
as ``city=toronto beds=2`` for ``favorites.browse_listings``.  The session comes from the environment
(``spark-submit`` settings); the result is written to the output folder.
"""

from __future__ import annotations

import argparse
import importlib
import typing
from collections.abc import Callable

from rentlens.session import build_session


def job_parameters(job: Callable, given: list[str]) -> dict:
    """``name=value`` texts as arguments of ``job``, in the types it declares."""
    types = {name: kind for name, kind in typing.get_type_hints(job).items() if name not in ("spark", "base_dir", "return")}
    found = {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in types:
            raise ValueError(f"{text!r} is no parameter of this job; it takes {', '.join(types) or 'none'}")
        kind = next(t for t in typing.get_args(types[name]) or [types[name]] if t is not type(None))
        found[name] = kind(value)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rentlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function in rentlens.plans, e.g. market.pet_share")
    parser.add_argument("tables", help="folder holding <name>.parquet tables")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--set", nargs="+", default=[], metavar="name=value", help="further parameters of the job")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"rentlens.plans.{module_name}"), func_name)
    parameters = job_parameters(job, args.set)
    spark = build_session(app_name=f"rentlens {args.job}")
    result = job(spark, args.tables, **parameters)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
