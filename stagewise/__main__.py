"""Run one named job over a folder of offer tables.

    python -m stagewise JOB DATA_DIR [--show N] [--output PATH]

``--show`` prints up to N result rows; ``--output`` writes the whole result
as Parquet to PATH, replacing what is there.  ``python -m stagewise --list``
lists the jobs.  What jobs record, such as the number of interviews booked,
goes to standard error.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from stagewise.plans import runs
from stagewise.session import build_session


def available_jobs() -> dict:
    """Public functions of ``runs`` that take ``(spark, data_dir)``."""
    jobs = {}
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != runs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stagewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"give a job and a data folder; jobs: {', '.join(sorted(jobs))}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stagewise").setLevel(logging.INFO)
    spark = build_session()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
