"""Run one operator on a corpus directory: ``python -m strata.llm JOB CORPUS OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from strata.llm import queries
from strata.session import session_builder

JOBS = (
    queries.page_articles,
    queries.document_languages,
    queries.document_quality,
    queries.documents_without_boilerplate,
    queries.near_duplicate_components,
    queries.document_secrets,
    queries.document_personal_data,
    queries.document_mix,
    queries.nearest_embeddings,
    queries.document_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its full result as Parquet."""
    parser = argparse.ArgumentParser("strata.llm", description="Prepare a text corpus.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("``", "")
        )
        subparser.add_argument(
            "corpus", help="folder of documents, pages and embeddings"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = session_builder(f"strata {args.job.__name__}").getOrCreate()
    args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
