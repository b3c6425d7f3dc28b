"""Run one named job from the command line.

    python -m stockyard JOB LANDED_ROOT [--out PATH] [--master local[8]] [--checkpoint-dir DIR] [--show N]

JOB is a function name from ``stockyard.plans.queries``, ``stockyard.plans.loads`` or ``stockyard.plans.chains``
(for example ``health_score_mart`` or ``refresh_prices_company``). The result is written as Parquet to --out,
or its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from stockyard.plans import chains, loads, queries
from stockyard.session import build_session


def find_job(name: str):
    for module in (queries, loads, chains):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stockyard", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result as Parquet here (must not exist)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for written intermediate tables")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, f"stockyard-{args.job}", extra=extra)
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
