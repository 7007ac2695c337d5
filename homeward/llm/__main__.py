"""Run one text operator over a folder of input tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from homeward.errors import HomewardError
from homeward.llm import queries
from homeward.runtime import build_session

COMMANDS = {
    "toxicity": queries.toxicity_severity,
    "languages": queries.predicted_languages,
    "exact-duplicates": queries.exact_copies,
    "near-duplicates": queries.simhash_groups,
    "contamination": queries.benchmark_contamination,
    "token-counts": queries.document_token_counts,
    "packing": queries.packed_pieces,
    "token-store": queries.stored_token_ids,
    "archives": queries.archived_pages,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m homeward.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    try:
        COMMANDS[args.command](build_session(), args.data).write.parquet(args.output)
    except HomewardError as error:
        parser.exit(1, f"{error}\n")


if __name__ == "__main__":
    main()
