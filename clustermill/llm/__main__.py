"""Run a corpus query over a data folder and write its result as Parquet to a new folder."""

import argparse
from collections.abc import Sequence

from clustermill.llm import queries
from clustermill.session import build_session

COMMANDS = (
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.license_matches,
    queries.piece_round_trip,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query. Each query is exposed as a subcommand, with its docstring as the help text."""
    parser = argparse.ArgumentParser(prog="clustermill.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        command = commands.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.add_argument("corpus", help="the folder with documents.parquet")
        command.add_argument("output", help="a folder that does not exist yet")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
