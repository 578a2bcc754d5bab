"""Run one of the text jobs on the tables of a data folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from studytrail import catalog
from studytrail.session import tune_shuffle_partitions, start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = catalog.jobs_in("llm")
    parser = argparse.ArgumentParser(
        prog="python -m studytrail.llm",
        description=__doc__,
        epilog="\n".join(
            f"  {name:26}{catalog.purpose(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of those listed below"
    )
    parser.add_argument(
        "--tables", required=True, help="holds one NAME.parquet per table"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result and any files"
    )
    args = parser.parse_args(argv)

    spark, job = start_session(), jobs[args.job]
    tune_shuffle_partitions(spark, args.tables)
    job_kwargs = (
        {"output": f"{args.output}/files"} if catalog.writes_tables(job) else {}
    )
    job(spark, args.tables, **job_kwargs).write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
