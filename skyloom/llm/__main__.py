"""Run a corpus operator with its production settings on a directory of datasets."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from skyloom.llm import queries
from skyloom.session import get_session

JOBS = {
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "licenses": queries.license_findings,
    "urls": queries.url_verdicts,
    "near-duplicates": queries.near_duplicate_groups,
    "repeats": queries.repeated_passage_report,
    "sentence-pieces": queries.sentence_piece_ids,
    "packing": queries.packed_pieces,
    "shards": queries.shard_assignments,
    "top-matches": queries.embedding_top_matches,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skyloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        command = commands.add_parser(name, help=job.__doc__.replace("%", "%%"))
        command.set_defaults(job=job)
        command.add_argument("data_dir")
        command.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    args.job(get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
