"""Run one job over a folder of tables from the command line.

    python -m faultline JOB TABLES_DIR [--out PATH] [--show N]

The result is written as Parquet to PATH, or its first N rows are shown.
"""

from __future__ import annotations

import argparse

from faultline.plans import find_job
from faultline.session import local_session


def main() -> None:
    ap = argparse.ArgumentParser(prog="faultline")
    ap.add_argument("job")
    ap.add_argument("tables_dir")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--cores", type=int, default=8)
    args = ap.parse_args()
    spark = local_session(cores=args.cores)
    df = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=120)


if __name__ == "__main__":
    main()
