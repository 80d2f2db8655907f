"""Run one corpus job on a folder of Parquet tables, and store its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cohortlab.llm import jobs
from cohortlab.runtime.session import build_session

JOBS = (
    jobs.simhash_groups,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.url_verdicts,
    jobs.document_languages,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.embedding_neighbours,
    jobs.token_totals,
    jobs.packed_pieces,
)

# Help text for job-specific parameters, each of which is exposed as a CLI option.
PARAMETER_HELP = {
    "allow": "entries such as example.net/en/ that let a URL pass",
    "block": "entries that reject a URL",
    "ledger_dir": "ledger to bring up to date; by default a new one",
    "batch_id": "name of this update; one that the ledger knows is not booked again",
    "tokenizer_paths": "one tokenizer file for each version to count with",
    "tokenizer_path": "tokenizer file",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlab.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        job_parser.add_argument(
            "--data", required=True, help="folder of Parquet tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                nargs="*" if isinstance(parameter.default, tuple) else None,
                default=parameter.default,
                help=PARAMETER_HELP[parameter.name],
            )
        job_parser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job, data_dir, output_dir = (
        options.pop(name) for name in ("job", "data", "output")
    )
    job(build_session(), data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
