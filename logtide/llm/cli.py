"""Run a job on a stored corpus. Master, memory and spark.checkpoint.dir come from spark-submit."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from logtide.llm.jobs import JOBS
from logtide.session import build_session


def main(
    job: Callable[[SparkSession, str], DataFrame] | None = None,
    argv: Sequence[str] | None = None,
) -> None:
    """Run ``job`` if given, otherwise the job named on the command line."""
    jobs_by_name = {job_fn.__name__: job_fn for job_fn in JOBS}
    parser = ArgumentParser(description=__doc__)
    if job is None:
        parser.add_argument(
            "job", choices=jobs_by_name, metavar="JOB", help="one of: %(choices)s"
        )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    (job or jobs_by_name[args.job])(spark, args.data).write.parquet(args.output)
