"""Run one training-data job on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from assaylake.llm import queries
from assaylake.session import get_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.quality_scores,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.embedding_neighbours,
        queries.source_mix,
        queries.packed_sequences,
        queries.balanced_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(f"{name:24}{job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        prog="assaylake.llm",
        description=__doc__,
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives it")
    options = parser.parse_args(argv)
    JOBS[options.job](get_session(options.master), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
