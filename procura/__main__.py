"""Run one job from the command line.

    python -m procura list
    python -m procura <job> <input folder> [--out <path>] [--show N]

``<job>`` is any ``<name>_job`` of the plans, quality and streaming
modules. Without ``--out`` the row count (and, with ``--show``, the first
rows) is printed; with ``--out`` the result replaces the Parquet table at
that path.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = ("procura.plans.vendors", "procura.plans.items", "procura.plans.contracts",
           "procura.plans.spend", "procura.plans.prices", "procura.plans.history",
           "procura.plans.lineage", "procura.plans.supplier_matching",
           "procura.plans.taxonomy", "procura.plans.terms", "procura.plans.parts",
           "procura.plans.price_history", "procura.plans.price_model", "procura.plans.supplier_spend", "procura.quality.jobs",
           "procura.streaming.stream_jobs")


def available_jobs() -> dict:
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="procura", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here, replacing it")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.base:
        parser.error(f"unknown job {args.job!r} or missing input folder; see 'list'")

    from procura.session import build_session

    spark = build_session(app_name=f"procura-{args.job}")
    result = jobs[args.job](spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())
        if args.show:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
