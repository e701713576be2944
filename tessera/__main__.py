"""Run one tessera job from the command line.

    python -m tessera JOB DATA_DIR --checkpoint-dir SHARED_DIR [--master local[*]] [--show 20]

JOB is the name of a function in ``tessera.jobs`` (for example
``orphan_counts_home`` or ``quality_run_end_to_end``); DATA_DIR is a folder of
Parquet tables named ``<table>.parquet``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ["audit", "cases", "reports", "history", "pipeline", "streams", "models"]


def find_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(f"tessera.jobs.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not fname.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    jobs[fname] = fn
    return jobs


def main(argv=None) -> None:
    jobs = find_jobs()
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run one tessera job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--checkpoint-dir", required=True, help="folder shared by the whole cluster")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    from tessera.session import build_session
    spark = build_session(args.master, extra={"spark.checkpoint.dir": args.checkpoint_dir})
    jobs[args.job](spark, args.data_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
