"""Command-line interface for the corpus queries: ``python -m farefolio.llm --help``."""

import argparse
from collections.abc import Sequence

from farefolio.llm import queries
from farefolio.session import build_session

QUERIES = (
    queries.paragraph_duplicates,
    queries.document_languages,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.repeated_substrings,
    queries.document_fingerprints,
    queries.document_tokens,
    queries.document_licenses,
    queries.document_toxicity,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and either display the result or write it to Parquet."""
    parser = argparse.ArgumentParser(prog="python -m farefolio.llm")
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    args = parser.parse_args(argv)

    result_df = args.query(build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
