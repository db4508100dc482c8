"""``python -m quoteloom.llm JOB --data FOLDER --output FOLDER`` runs one corpus job."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quoteloom.llm import jobs
from quoteloom.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "data"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="quoteloom.llm",
        epilog="\n".join(f"{name:22}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=list(JOBS), metavar="job")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
