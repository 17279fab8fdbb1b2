"""Command-line interface for the corpus operators. Run ``python -m tallyhouse.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import quality, queries
from tallyhouse.llm.conversations import repair_conversations
from tallyhouse.llm.documents import load_corpus_table
from tallyhouse.llm.manifest import Manifest, build_manifest
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.sharding import DEFAULT_NUM_SLOTS, SlotMapStore, write_shards
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.session import start_session


def _deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes from the documents."""
    return remove_repeated_substrings(load_corpus_table(spark, data_dir, "documents"))


def _build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents together into sequences of 2048 token ids."""
    return assemble_sequences(
        pack_documents(load_corpus_table(spark, data_dir, "documents"))
    )


def _score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a ranker trained on all labelled documents."""
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, labels)


def _build_conversation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults, and the edits and cost of its optimal repair."""
    return repair_conversations(
        load_corpus_table(spark, data_dir, "conversations")
    ).report()


_JOBS = {
    "dedup-lines": queries.deduplicated_lines,
    "dedup-substrings": _deduplicate_substrings,
    "group-near-duplicates": queries.near_duplicate_groups,
    "count-near-duplicates": queries.near_duplicate_links,
    "pack": _build_packed_sequences,
    "fingerprint": queries.paragraph_fingerprints,
    "count-tokens": queries.unigram_token_counts,
    "find-contamination": queries.benchmark_contamination,
    "score-toxicity": queries.toxicity_scores,
    "scan-licenses": queries.license_notices,
    "score-quality": _score_quality,
    "repair-conversations": queries.repaired_conversations,
    "audit-conversations": _build_conversation_report,
}
_SHARD_HELP = (
    "The documents in shards of near-equal bytes, by the next version of a slot map."
)
_MANIFEST_HELP = "The Merkle tree of the documents, with its root in manifest.json."
_VERIFY_HELP = "Whether each document is as a manifest recorded it, with its proof."
_MISSING_HELP = "The leaves of a manifest whose documents were removed or changed."
_CHANGES_HELP = "The ids that were added, removed or changed between two manifests."
_FIT_HELP = (
    "The weights of a quality ranking in ranker.json, from preference pairs or labels."
)
_FILTER_HELP = "The documents without the share that a fitted ranking finds weakest."
_RANKER_FILE = "ranker.json"


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--data", required=True, help="folder of documents.parquet")
    io_parser.add_argument(
        "--output", required=True, help="new folder to write Parquet to"
    )
    parser = argparse.ArgumentParser(
        "tallyhouse.llm", description="Corpus jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in _JOBS.items():
        subparsers.add_parser(name, help=job.__doc__, parents=[io_parser])
    shard_parser = subparsers.add_parser("shard", help=_SHARD_HELP, parents=[io_parser])
    shard_parser.add_argument(
        "--map", required=True, help="folder of the slot map's versions"
    )
    shard_parser.add_argument(
        "--shards", type=int, default=queries.NUM_SHARDS, help="number of shards"
    )
    shard_parser.add_argument(
        "--slots",
        type=int,
        default=DEFAULT_NUM_SLOTS,
        help="virtual slots of a new map",
    )
    subparsers.add_parser("build-manifest", help=_MANIFEST_HELP, parents=[io_parser])
    for name, help_text in (("verify", _VERIFY_HELP), ("find-missing", _MISSING_HELP)):
        check_parser = subparsers.add_parser(name, help=help_text, parents=[io_parser])
        check_parser.add_argument(
            "--manifest", required=True, help="folder that build-manifest wrote"
        )
    compare_parser = subparsers.add_parser("compare-manifests", help=_CHANGES_HELP)
    compare_parser.add_argument(
        "--old", required=True, help="manifest of the earlier version"
    )
    compare_parser.add_argument(
        "--new", required=True, help="manifest of the later version"
    )
    compare_parser.add_argument(
        "--output", required=True, help="new folder to write Parquet to"
    )
    fit_parser = subparsers.add_parser(
        "fit-quality", help=_FIT_HELP, parents=[io_parser]
    )
    fit_parser.add_argument(
        "--preferences", help="Parquet of winner_id and loser_id, in place of labels"
    )
    filter_parser = subparsers.add_parser(
        "filter-quality", help=_FILTER_HELP, parents=[io_parser]
    )
    filter_parser.add_argument(
        "--ranker", required=True, help="folder that fit-quality wrote"
    )
    filter_parser.add_argument(
        "--reject-share", type=float, required=True, help="from 0 to 1"
    )
    return parser


def _fit_quality_ranker(docs: DataFrame, args: argparse.Namespace) -> None:
    spark = docs.sparkSession
    if args.preferences:
        pairs = spark.read.parquet(args.preferences)
    else:
        pairs = quality.preferences_from_labels(
            load_corpus_table(spark, args.data, "labels")
        )
    signals = quality.compute_quality_signals(docs)
    ranker = quality.fit_ranker(signals, pairs)
    ranker.save(spark, f"{args.output}/{_RANKER_FILE}")
    print(f"agreement with the fitted pairs: {ranker.agreement(signals, pairs)}")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    if args.command in _JOBS:
        _JOBS[args.command](spark, args.data).write.parquet(args.output)
        return
    if args.command == "compare-manifests":
        old, new = (Manifest.load(spark, path) for path in (args.old, args.new))
        new.changes_since(old).write.parquet(args.output)
        return
    docs = load_corpus_table(spark, args.data, "documents")
    if args.command == "build-manifest":
        build_manifest(docs).save(args.output)
    elif args.command == "verify":
        Manifest.load(spark, args.manifest).verify(docs).write.parquet(args.output)
    elif args.command == "find-missing":
        Manifest.load(spark, args.manifest).missing_from(docs).write.parquet(
            args.output
        )
    elif args.command == "fit-quality":
        _fit_quality_ranker(docs, args)
    elif args.command == "filter-quality":
        ranker = quality.QualityRanker.load(spark, f"{args.ranker}/{_RANKER_FILE}")
        quality.remove_low_quality(docs, ranker, args.reject_share).write.parquet(
            args.output
        )
    else:
        slot_map = SlotMapStore(spark, args.map).rebalance(
            docs, args.shards, args.slots
        )
        write_shards(slot_map.assign(docs), args.output)
