"""Run a named query over a folder of tables and write its result.

    python -m gridlens yearly_stats /data/tables /data/out/yearly --format csv
    python -m gridlens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gridlens.plans import catalog

# Catalog functions whose names differ from the query they compute.
RENAMED = {"year_start": catalog.year_start_query, "month_start": catalog.month_start_query}


def named_queries() -> dict:
    """Every public catalog function of (spark, tables folder), by query name."""
    found = {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__ and not name.endswith("_query")
    }
    found.update(RENAMED)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding grid_readings.parquet and the other tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list:
        for name, fn in queries.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.query and args.tables and args.output):
        parser.error("query, tables and output are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; use --list")
    from gridlens.session import build_session
    from gridlens.sources.files import write_csv

    spark = build_session(master=args.master)
    result = queries[args.query](spark, args.tables)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
