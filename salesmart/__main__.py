"""Command line: run one scheduled load.

    python -m salesmart --input 'inbox/*.csv' --store /shared/salesmart [--run-timestamp ...]

Prints the run's result as JSON. Errors propagate with a non-zero exit status.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
from dataclasses import fields

from salesmart.config import Rules
from salesmart.plans.load import LoadOptions, run_incremental_load
from salesmart.session import build_session
from salesmart.sources import SalesStore, read_delivery_csv


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run one incremental sales load.")
    parser.add_argument("--input", nargs="+", required=True, help="delivered CSV files, folders or globs")
    parser.add_argument("--store", required=True, help="root folder of the job's tables")
    parser.add_argument("--run-timestamp", help="run time, yyyy-MM-dd HH:mm:ss (default: now)")
    parser.add_argument("--checkpoint-dir", help="shared folder for lineage cuts, if the cluster names none")
    parser.add_argument("--date-format", action="append", default=[], help="a further form of sale dates, such as dd/MM/yyyy")
    parser.add_argument("--split-type-errors", action="store_true", help="count unreadable values apart from missing ones")
    bounds = [f.name for f in fields(Rules) if f.name.startswith(("min_", "max_"))]
    for name in bounds:
        parser.add_argument(f"--{name.replace('_', '-')}", type=float, default=getattr(Rules, name), help="inclusive bound (default: %(default)s)")
    args = parser.parse_args(argv)
    rules = Rules(**{name: getattr(args, name) for name in bounds}, date_formats=tuple(args.date_format), split_type_errors=args.split_type_errors)

    run_ts = (
        dt.datetime.strptime(args.run_timestamp, "%Y-%m-%d %H:%M:%S")
        if args.run_timestamp
        else dt.datetime.now().replace(microsecond=0)
    )
    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    result = run_incremental_load(spark, read_delivery_csv(spark, args.input), SalesStore(args.store), LoadOptions(run_timestamp=run_ts, rules=rules))
    print(json.dumps({
        "records_in_batch": result.records_in_batch,
        "rows_inserted": result.rows_inserted,
        "latest_date": result.latest_date.isoformat() if result.latest_date else None,
        "rows_skipped_late": result.rows_skipped_late,
        **{k: int(v) for k, v in result.counters.items()},
        "run_timestamp": result.run_timestamp.isoformat(sep=" "),
    }))


if __name__ == "__main__":
    main()
