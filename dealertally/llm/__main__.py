"""Command line: run one of the text jobs on a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from dealertally.llm import queries
from dealertally.session import build_session
from dealertally.sources.scratch import Lifetime

JOBS = (
    queries.predicted_languages,
    queries.exact_duplicates,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.benchmark_hits,
    queries.secret_spans,
    queries.url_verdicts,
    queries.formatted_chats,
    queries.token_histogram,
    queries.source_divergence,
    queries.source_mix,
    queries.infilling_examples,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m dealertally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if job is queries.exact_duplicates:
            subparser.add_argument(
                "--index", dest="index_dir", help="folder of a lasting digest index"
            )
        if job is queries.archived_pages:
            subparser.add_argument(
                "--archives",
                dest="archive_dir",
                required=True,
                help="new folder for the archives",
            )
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job, source_dir, output_dir = (
        options.pop(name) for name in ("job", "source", "output")
    )
    spark = build_session()
    with Lifetime(spark):
        job(spark, source_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
