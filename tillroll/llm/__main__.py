"""Run one job on a folder of corpus tables, and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import session_builder

JOBS = (
    queries.toxicity_scores,
    queries.language_predictions,
    queries.quality_verdicts,
    queries.masked_model_scores,
    queries.near_duplicate_components,
    queries.deduplicated_texts,
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    queries.token_file_index,
    queries.shard_assignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).partition("\n")[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output-dir", required=True, help="folder for the job's files"
            )
    job_kwargs = vars(parser.parse_args(argv))
    job = job_kwargs.pop("job")
    result_dir = job_kwargs.pop("save")
    job(session_builder().getOrCreate(), **job_kwargs).write.parquet(result_dir)


if __name__ == "__main__":
    main()
