"""Runs one job and writes its result: ``python -m flowsift JOB DATA_DIR OUT_DIR``.

JOB is a job name such as ``leakage_scores`` or a report such as ``validation_report``;
DATA_DIR holds the landed tables; OUT_DIR receives the result as headed CSV (one sub-folder
per table for reports). ``--checkpoint-dir`` names the shared folder for intermediate tables.
"""

from __future__ import annotations

import argparse

from flowsift.plans import deliveries, exploration, leakage, preprocessing, results, training, validation
from flowsift.session import build_session
from flowsift.sources.sinks import write_report, write_reports

MODULES = (exploration, validation, leakage, preprocessing, results, deliveries, training)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="flowsift", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", required=True)
    parser.add_argument("--format", default="csv", choices=("csv", "parquet"))
    args = parser.parse_args(argv)
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    result = find_job(args.job)(spark, args.data_dir)
    if isinstance(result, dict):
        write_reports(result, args.out_dir, args.format)
    else:
        write_report(result, args.out_dir, args.format)
    spark.stop()


if __name__ == "__main__":
    main()
