"""``python -m tillcast.llm JOB INPUTS OUTPUT`` runs one corpus job and writes its result as Parquet."""

import argparse

from tillcast.llm import queries
from tillcast.session import build_session

JOBS = (
    queries.language_model_scores,
    queries.sentencepiece_ids,
    queries.toxicity_scores,
    queries.document_fingerprints,
    queries.secret_findings,
    queries.exact_copies,
    queries.personal_data_findings,
    queries.near_copies,
    queries.packed_pieces,
    queries.balanced_shards,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillcast.llm", description="Corpus jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "inputs",
            help="the folder of documents.parquet, and of labels.parquet for toxicity",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
