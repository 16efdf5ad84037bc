"""Run one named job: ``python -m shoplens <job> <data_dir> [rows]``."""

import sys

from shoplens.jobs import JOBS
from shoplens.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print("usage: python -m shoplens <job> <data_dir> [rows]\njobs: " + ", ".join(sorted(JOBS)))
        return 2
    rows = int(argv[2]) if len(argv) > 2 else 20
    spark = build_session()
    JOBS[argv[0]](spark, argv[1]).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
