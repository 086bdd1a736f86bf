"""Run one corpus operator, with its production parameters, over a data folder."""

import argparse
from collections.abc import Sequence

from skytally.llm import queries
from skytally.session import get_session
from skytally.sources.folders import fail_if_exists

JOBS = {
    "extract-text": queries.main_texts,
    "identify-languages": queries.document_languages,
    "drop-boilerplate": queries.pages_without_boilerplate,
    "judge-urls": queries.url_verdicts,
    "find-copies": queries.exact_duplicate_groups,
    "find-near-copies": queries.near_duplicate_groups,
    "find-repeats": queries.repeated_passages,
    "mix": queries.source_mix,
    "pack": queries.packed_sequences,
    "search-vectors": queries.nearest_vectors,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its result to a new Parquet table."""
    parser = argparse.ArgumentParser(prog="python -m skytally.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder of documents, pages and embeddings"
    )
    parser.add_argument("--output", required=True, help="new Parquet table")
    args = parser.parse_args(argv)
    spark = get_session(f"skytally {args.job}")
    fail_if_exists(spark, args.output)
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
