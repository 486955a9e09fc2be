"""Run one job from the command line and write its result as Parquet.

    python -m citaflow availability.free_slots /data/clinic /out/free_slots \\
        --master 'local[8]' --partition-by slot_date

The job is ``<module>.<function>`` of ``citaflow.plans`` (or
``citaflow.streaming``), called as ``function(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from citaflow.session import build_session
from citaflow.sources.tables import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="citaflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function, e.g. availability.free_slots")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("out_dir", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master; default: from the environment")
    parser.add_argument("--partition-by", action="append", default=[], help="partition column of the output")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    module = None
    for package in ("citaflow.plans", "citaflow.streaming"):
        try:
            module = importlib.import_module(f"{package}.{module_name}")
            break
        except ModuleNotFoundError:
            continue
    if module is None or not hasattr(module, function_name):
        parser.error(f"unknown job {args.job}")
    spark = build_session(args.master) if args.master else build_session()
    result = getattr(module, function_name)(spark, args.data_dir)
    write_table(result, args.out_dir, partition_by=args.partition_by or None)
    print(f"wrote {args.out_dir}")


if __name__ == "__main__":
    main()
