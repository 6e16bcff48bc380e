"""CLI entry points for the batch, standalone and streaming jobs and the analytical queries."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from postlens import defaults
from postlens.plans.clustering import (
    run_clustering,
    run_labeling,
    run_standalone,
    run_word_counts,
)
from postlens.plans.ingest import load_exports
from postlens.plans.mirror import run_refresh
from postlens.plans.model import CaptionModel
from postlens.plans.rebuild import run_rebuild
from postlens.plans.search import run_choose_k, run_sweep
from postlens.session import session_builder
from postlens.sources.stores import Store, open_store
from postlens.streaming.clusters import ClusterActivity, UpdateCenters
from postlens.streaming.feed import DeduplicatePosts, read_feed
from postlens.streaming.posts import AppendPosts, LabelPosts
from postlens.streaming.users import ActiveUsers, UpsertAccounts, WordCounts

MODES = {
    "clustering": "cluster active users' posts and replace the five result tables",
    "sweep": "score a range of k and replace the tables wsse and evaluator",
    "choose-k": "replace sample_posts with the labels of the best k; resumable",
    "label": "label a table's posts with the saved model, into labeled_posts",
    "word-counts": "replace word_counts only",
    "refresh": "merge post_changes into a stored copy of the posts and replace word_counts",
    "refresh-all": "refresh all five result tables, labeling with the saved model",
    "rebuild": "cluster anew under the numbers in sample_posts, and list the posts' moves in moves",
    "load-exports": "load a table of JSON lines into posts and quarantine",
}

# Streaming jobs, grouped by what they need at startup: nothing, stored posts, or the saved model.
BASIC_STREAMS = {"active-users": ActiveUsers, "word-counts": WordCounts}
LOAD_STREAMS = {"append-posts": AppendPosts, "upsert-accounts": UpsertAccounts}
MODEL_STREAMS = {
    "label-posts": LabelPosts,
    "cluster-activity": ClusterActivity,
    "update-centers": UpdateCenters,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the batch job selected by ``--mode``."""
    parser = _job_parser()
    args = parser.parse_args(argv)
    if args.mode in ("choose-k", "refresh", "refresh-all") and not args.state:
        parser.error(f"--mode {args.mode} needs --state")
    in_place = (args.destination or args.location).rstrip("/") == args.location.rstrip(
        "/"
    )
    if args.mode == "load-exports" and in_place:
        parser.error(
            "--mode load-exports replaces posts, so it needs a --destination of its own"
        )
    source, store = _open_stores(args)
    input_df = source.read(args.table)
    settings = {"min_captions": args.min_captions, "seed": args.seed}

    match args.mode:
        case "clustering":
            output_options = {"verbose": args.verbose, "word_rows": args.word_rows}
            clustering = run_clustering(
                store, input_df, k=args.k, **output_options, **settings
            )
            if args.report:
                store.overwrite("cluster_report", clustering.report())
            if args.save_model:
                clustering.model.save(store)
        case "sweep":
            run_sweep(store, input_df, *args.range, **settings)
        case "choose-k":
            run_choose_k(store, args.state, input_df, *args.range, **settings)
        case "label":
            run_labeling(store, input_df)
        case "word-counts":
            run_word_counts(store, input_df, min_captions=args.min_captions)
        case "refresh" | "refresh-all":
            model = CaptionModel.load(store) if args.mode == "refresh-all" else None
            changes_df = source.read("post_changes")
            run_refresh(
                store, args.state, input_df, changes_df, args.min_captions, model
            )
        case "rebuild":
            moves = run_rebuild(
                store, input_df, store.read("sample_posts"), k=args.k, **settings
            )
            store.overwrite("moves", moves)
        case "load-exports":
            load_exports(store, input_df)


def standalone_main(argv: Sequence[str] | None = None) -> None:
    """Run the standalone clustering job, which only accepts source and destination options."""
    parser = _table_parser(
        "Cluster posts at k = 8; write only word_counts and sample_posts."
    )
    args = parser.parse_args(argv)
    source, store = _open_stores(args)
    run_standalone(store, source.read(args.table))


def stream_main(argv: Sequence[str] | None = None) -> None:
    """Run a streaming job over Parquet files as they arrive in a directory."""
    parser = _table_parser(
        "Follow a feed of posts. A saved model is read from the destination."
    )
    add = parser.add_argument
    add("--job", required=True, choices=[*BASIC_STREAMS, *LOAD_STREAMS, *MODEL_STREAMS])
    add("--inbox", required=True, metavar="FOLDER", help="where new posts arrive")
    add(
        "--state",
        required=True,
        metavar="FOLDER",
        help="the job's tables and checkpoint",
    )
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute' (default: catch up)",
    )
    add(
        "--publish",
        metavar="TABLE",
        help="after catching up, copy the result to this table",
    )
    args = parser.parse_args(argv)
    source, store = _open_stores(args)
    spark = SparkSession.active()

    if args.job in MODEL_STREAMS:
        job = MODEL_STREAMS[args.job](spark, args.state, CaptionModel.load(store))
    elif args.job in LOAD_STREAMS:
        job = LOAD_STREAMS[args.job](spark, args.state)
        job.load(source.read(args.table))
    else:
        job = BASIC_STREAMS[args.job](spark, args.state)
    if isinstance(job, ActiveUsers | WordCounts | UpdateCenters):
        job = DeduplicatePosts(args.state, job)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(read_feed(spark, args.inbox), **trigger).awaitTermination()
    if args.publish:
        store.overwrite(args.publish, job.result())


def query_main(argv: Sequence[str] | None = None) -> None:
    """Run a ready-made analysis and store its result under the function's name."""
    parser = argparse.ArgumentParser(description=query_main.__doc__)
    parser.add_argument("query", help="module and function, such as words.word_pairs")
    parser.add_argument("data_dir", help="the folder of Parquet tables to read")
    parser.add_argument("destination", help="the folder that receives the result")
    args = parser.parse_args(argv)
    try:
        query = resolve_name(f"postlens.queries.{args.query}")
    except (AttributeError, ValueError):
        parser.error(f"there is no analysis {args.query}")
    spark = _start()
    open_store(spark, args.destination).overwrite(
        query.__name__, query(spark, args.data_dir)
    )


def _start() -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)
    return session_builder().getOrCreate()


def _open_stores(args: argparse.Namespace) -> tuple[Store, Store]:
    """Start Spark and return the source and destination stores."""
    spark = _start()
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else None
    source = open_store(spark, args.location, options)
    return source, open_store(spark, args.destination or args.location, options)


def _table_parser(description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=description)
    add = parser.add_argument
    add("location", help="a folder of Parquet tables, or a JDBC URL")
    add("--table", default="posts", help="the input table (default: %(default)s)")
    add("--destination", help="where results go (default: the location)")
    add(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON file with user, password and so on",
    )
    return parser


def _job_parser() -> argparse.ArgumentParser:
    parser = _table_parser("Group social-media posts by the words in their captions.")
    add = parser.add_argument
    modes = "; ".join(f"{mode}: {description}" for mode, description in MODES.items())
    add(
        "--mode",
        choices=MODES,
        default="clustering",
        help=f"{modes} (default: %(default)s)",
    )
    add(
        "--k",
        type=int,
        default=defaults.CLUSTERS,
        help="clusters (default: %(default)s)",
    )
    add(
        "--range",
        type=int,
        nargs=2,
        default=[defaults.FIRST_K, defaults.LAST_K],
        metavar=("FIRST", "LAST"),
        help="the values of k to search (default: %(default)s)",
    )
    add(
        "--min-captions",
        type=int,
        default=defaults.MIN_CAPTIONS,
        help="captions that make a user active (default: %(default)s)",
    )
    add(
        "--seed",
        type=int,
        default=defaults.SEED,
        help="random seed (default: %(default)s)",
    )
    add("--state", metavar="FOLDER", help="where choose-k and refresh keep their state")
    add(
        "--verbose",
        action="store_true",
        help="log the centers, squared error and silhouette",
    )
    add(
        "--report",
        action="store_true",
        help="also write those to the table cluster_report",
    )
    add(
        "--word-rows",
        action="store_true",
        help="write cluster_words with a row per word",
    )
    add(
        "--save-model",
        action="store_true",
        help="also write the table model, for --mode label",
    )
    return parser
