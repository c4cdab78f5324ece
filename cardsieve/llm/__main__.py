"""Run a corpus job on a directory of tables and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from cardsieve.llm import queries
from cardsieve.session import build_session

JOBS = (
    queries.document_languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.duplicate_classes,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m cardsieve.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="holds the corpus tables as <table>.parquet"
        )
        subparser.add_argument("result_dir", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
