"""Run one named query from the command line.

    python -m wardline QUERY TABLES_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing PATH).
"""

from __future__ import annotations

import argparse
import inspect

from wardline import jobs
from wardline.session import build_session


def available_queries() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wardline", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available_queries())
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(f"wardline-{args.query}", master=args.master)
    result = getattr(jobs, args.query)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
