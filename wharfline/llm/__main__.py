"""`python -m wharfline.llm JOB --source FOLDER --output FOLDER` runs a corpus job and writes its result as Parquet."""

import argparse

from wharfline.llm.jobs import JOBS
from wharfline.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        "python -m wharfline.llm", description="Run a job on a text corpus."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--source",
            required=True,
            help="folder that holds the job's table, such as documents",
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    arguments = parser.parse_args()
    with build_session(arguments.job.__name__) as spark:
        arguments.job(spark, arguments.source).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
