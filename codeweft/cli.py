"""Build, maintain and audit code property graphs.

Exit codes: 0 for success, 1 if a check failed, 2 if the input could not be used.
"""

import inspect
import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import topics
from codeweft.errors import CodeweftError
from codeweft.functions import identity
from codeweft.jobs import (
    auditing,
    discovery,
    drills,
    indexing,
    parsing,
    publishing,
    syncing,
)
from codeweft.jobs.auditing import Status
from codeweft.jobs.maintenance import bucket_graph, read_bucketed_graph
from codeweft.operators import requests, store_audit
from codeweft.operators.checkpoints import checkpoint_states
from codeweft.operators.snapshot_checks import OPTIONAL_PHASE, PHASES
from codeweft.operators.syntax import as_sources, filter_python_files
from codeweft.plans.catalog import get_named_queries
from codeweft.session import build_session
from codeweft.sources.checkouts import (
    create_checkout_roots_df,
    default_repo_id,
    read_checkouts,
)
from codeweft.sources.checkpoints import read_checkpoint_folders
from codeweft.sources.snapshots import read_saved_snapshots
from codeweft.sources.tables import read_graph, read_table_at
from codeweft.sources.topics import EARLIEST, open_topics
from codeweft.storage.graph_store import GraphStore
from codeweft.storage.scratch import materialize
from codeweft.storage.tables import write_version
from codeweft.streaming.consumers import stream_documents, stream_graph
from codeweft.streaming.progress import IngestMonitor, ProgressListener
from codeweft.streaming.publications import PublicationTracker
from codeweft.streaming.runner import await_queries

type Command = Callable[[SparkSession, Namespace], Status | None]

_TOPICS_HELP = "a folder, or kafka://HOST:PORT"
_MAX_REJECTIONS_SHOWN = 10


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.show, truncate=False)


def _single_row_df(spark: SparkSession, **values) -> DataFrame:
    return spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def _read_corpus(
    spark: SparkSession, args: Namespace, discovered_only: bool = True
) -> DataFrame:
    """Read the corpus from a Parquet table or a checkout folder, opening only the required files."""
    if args.corpus.rstrip("/").endswith(".parquet"):
        files = read_table_at(spark, args.corpus, "repo_files")
        return (
            files
            if args.repo_id is None
            else files.where(F.col("repo_id") == args.repo_id)
        )
    if discovered_only:
        return discovery.checkout_corpus(_roots(spark, args))
    return read_checkouts(_roots(spark, args), keep=lambda path: path.endswith(".py"))


def _roots(spark: SparkSession, args: Namespace) -> DataFrame:
    return create_checkout_roots_df(
        spark, {args.repo_id or default_repo_id(args.corpus): args.corpus}
    )


def _select_requested_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Select the files given on the command line, or raise if any cannot be used."""
    corpus = _read_corpus(spark, args, discovered_only=False)
    repo_id = args.repo_id or default_repo_id(args.corpus)
    request = _single_row_df(spark, request_id=0, repo_id=repo_id, paths=args.paths)
    resolved = requests.resolve_paths(request, corpus)
    if rejected := resolved.where("verdict != 'ok'").take(_MAX_REJECTIONS_SHOWN):
        raise ValueError(
            "; ".join(f"{row.requested_path}: {row.verdict}" for row in rejected)
        )
    return corpus.join(resolved, ["repo_id", "file_path"], "left_semi")


def _discover(spark: SparkSession, args: Namespace) -> None:
    """Write the manifest of source files to index."""
    _show(discovery.write_manifest(_read_corpus(spark, args), args.output), args)


def _parse(spark: SparkSession, args: Namespace) -> None:
    """Parse the given Python files (default: all) and write their events as typed tables."""
    if args.paths:
        files = _select_requested_files(spark, args)
    else:
        files = filter_python_files(_read_corpus(spark, args, discovered_only=False))
    _show(parsing.write_events(as_sources(files), args.output), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the given files (default: all discovered files) to the topics."""
    sink = publishing.DryRun() if args.dry_run else open_topics(spark, args.topics)
    if args.paths:
        _show(
            publishing.publish(as_sources(_select_requested_files(spark, args)), sink),
            args,
        )
    else:
        _show(publishing.publish_repositories(_read_corpus(spark, args), sink), args)


def _consume_documents(spark: SparkSession, args: Namespace) -> None:
    """Stream file metadata into a document store."""
    settings = (
        args.store,
        args.checkpoint,
        args.topic,
        args.starting_offsets,
        args.every,
    )
    await_queries(stream_documents(spark, args.topics, *settings, args.batch_size))


def _consume_graph(spark: SparkSession, args: Namespace) -> None:
    """Stream nodes, edges and metadata into a graph store."""
    source = open_topics(spark, args.topics, args.batch_size)
    store = GraphStore(spark, args.store)
    await_queries(stream_graph(source, store, args.checkpoint, args.every))


def _monitor_graph(spark: SparkSession, args: Namespace) -> None:
    """Stream into a graph store, logging each batch and publishing rejects as dead letters."""
    dead_letter_sink = open_topics(spark, args.rejects)
    monitor = IngestMonitor(spark, args.progress, args.checkpoint, dead_letter_sink)
    source = open_topics(spark, args.topics, args.batch_size)
    store = GraphStore(spark, args.store)
    listener = ProgressListener(lambda event: print(json.dumps(event), flush=True))
    spark.streams.addListener(listener)
    try:
        await_queries(monitor.start(source, store.ingest, args.every))
        _show(monitor.progress.read().where(F.col("run_id") == monitor.run_id), args)
    finally:
        spark.streams.removeListener(listener)


def _track_publications(spark: SparkSession, args: Namespace) -> None:
    """Report each publication once all its nodes and edges have arrived, or it times out."""
    durations = timedelta(seconds=args.timeout), timedelta(days=args.forget_after)
    tracker = PublicationTracker(spark, args.output, args.checkpoint, *durations)
    await_queries(tracker.start(open_topics(spark, args.topics), args.every))
    _show(tracker.status().groupBy("status").count(), args)


def _index(spark: SparkSession, args: Namespace) -> None:
    """Load a corpus through the topics into an index's graph and document stores."""
    index = indexing.Index(spark, args.index, args.batch_size, args.documents)
    _show(
        indexing.index_repositories(_read_corpus(spark, args), index, args.as_of), args
    )


def _reindex(spark: SparkSession, args: Namespace) -> None:
    """Update an index from a Parquet file or folder of edits."""
    index = indexing.Index(spark, args.index, args.batch_size, args.documents)
    if args.every:
        await_queries(*indexing.follow_edits(args.edits, index, args.every))
    else:
        _show(indexing.reindex_edits(args.edits, index), args)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Rescan a checkout folder: index new and modified source files, and remove deleted ones."""
    index = indexing.Index(spark, args.index, args.batch_size, args.documents)
    files = syncing.sync_checkouts(_roots(spark, args), index, folder=args.folder)
    _show(files.where("change != 'unchanged'"), args)


def _compare_stores(spark: SparkSession, args: Namespace) -> Status:
    """List the files whose records differ between an index's graph and document stores."""
    index = indexing.Index(spark, args.index, documents=args.documents)
    files = index.graph.read(with_stubs=False).files
    differences = materialize(
        store_audit.differing_records(files, index.documents.read())
    )
    _show(differences, args)
    return Status.PASSED if differences.isEmpty() else Status.FAILED


def _bucket_graph(spark: SparkSession, args: Namespace) -> None:
    """Bucket the exported graph in a data folder by file, to speed up repeated audits."""
    _show(
        bucket_graph(read_graph(spark, args.data), args.output, args.buckets).files,
        args,
    )


def _reconcile(spark: SparkSession, args: Namespace) -> Status:
    """List the files of a bucketed graph whose state, nodes, edges and document are inconsistent."""
    graph = read_bucketed_graph(spark, args.graph)
    results = store_audit.reconcile(
        graph, read_table_at(spark, args.documents, "metadata_docs")
    )
    failures = write_version(results.where("NOT passed"), args.output)
    _show(failures, args)
    return Status.PASSED if failures.isEmpty() else Status.FAILED


def _verify_graph(spark: SparkSession, args: Namespace) -> Status:
    """Check an index's graph for duplicate ids and unresolved placeholders."""
    result = store_audit.verify_graph(
        indexing.Index(spark, args.index).graph.read()
    ).first()
    print(*(f"{name}: {value}" for name, value in result.asDict().items()), sep="\n")
    return Status.PASSED if result.passed else Status.FAILED


def _checkpoints(spark: SparkSession, args: Namespace) -> None:
    """Report progress, pending batches and corruption for streaming checkpoints."""
    _show(checkpoint_states(read_checkpoint_folders(spark, args.folders)), args)


def _snapshot(spark: SparkSession, args: Namespace) -> Status:
    """Snapshot one file across an index's stores and checkpoint, and validate the snapshot."""
    repo_id, file_id = (
        F.lit(value).cast("string") for value in (args.repo_id, args.file_id)
    )
    target = _single_row_df(
        spark, audit_id=0, file_path=args.path, repo_id=repo_id, file_id=file_id
    )
    # Filtering by file id prunes the read to one bucket. The id can be derived from repo and path.
    resolved_id = target.select(F.coalesce("file_id", identity.file_id())).first()[0]
    file_filter = (
        F.col("file_id") == resolved_id
        if resolved_id
        else F.col("file_path") == args.path
    )
    index = indexing.Index(spark, args.index, documents=args.documents)
    audit = index.capture(target, args.output, of_files=file_filter)
    _show(audit.rows.select("target.*", "status", "validation.failures"), args)
    return audit.status()


def _verify_replay(spark: SparkSession, args: Namespace) -> Status:
    """Validate the snapshots taken after each phase of a replay."""
    paths = {phase: getattr(args, phase) for phase in PHASES if getattr(args, phase)}
    audit = auditing.verify_replay_runs(read_saved_snapshots(spark, paths), args.output)
    _show(audit.rows.drop("checks"), args)
    return audit.status()


def _experiment(spark: SparkSession, args: Namespace) -> Status:
    """Run replay, edit and restart phases on an empty index; validate each edited file's snapshots."""
    edits = read_table_at(spark, args.edits, "file_edits")
    audit = drills.replay_acceptance(
        _read_corpus(spark, args), edits, indexing.Index(spark, args.index)
    )
    _show(audit.rows.drop("checks"), args)
    return audit.status()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the tables of a data folder."""
    result = get_named_queries()[args.name](spark, args.data)
    _show(result if args.output is None else write_version(result, args.output), args)


def _positive(text: str) -> int:
    if (number := int(text)) < 1:
        raise ArgumentTypeError("must be at least 1")
    return number


def _argument(*names: str, **settings) -> Callable[[ArgumentParser], object]:
    return lambda parser: parser.add_argument(*names, **settings)


_CORPUS_ARGS = [
    _argument("corpus", help="a checkout folder, or a table of files named *.parquet"),
    _argument(
        "--repo-id", help="the repository's id; for a folder, by default its name"
    ),
]
_PATHS_ARG = _argument(
    "paths", nargs="*", help="files relative to the root; they bypass discovery"
)
_OUTPUT_ARG = _argument(
    "--output", required=True, help="a folder that receives a new version"
)
_DATA_ARG = _argument("data", help="the folder that holds the tables")
_INDEX_ARG = _argument("--index", required=True, help="the folder of the index")
_DOCUMENTS_ARG = _argument(
    "--documents",
    help="the document store, if outside the index: a folder or mongodb://HOST/DATABASE.COLLECTION",
)
_EDITS_ARG = _argument(
    "--edits", required=True, help="a Parquet file or folder of edits"
)
_POLL_INTERVAL_ARG = _argument(
    "--every", help="keep polling at this interval, such as '10 seconds'"
)
_BATCH_SIZE_ARG = _argument(
    "--batch-size",
    type=_positive,
    help="the most records to apply and commit at a time",
)
_AS_OF_ARG = _argument(
    "--as-of",
    default=indexing.BEFORE_ALL_EDITS,
    help="when the checkouts were taken, as 2025-01-31T12:00:00Z; by default before every edit",
)
_STREAM_ARGS = [
    _argument(
        "--topics", required=True, help=f"{_TOPICS_HELP}, or a log named *.parquet"
    ),
    _argument("--checkpoint", required=True),
    _POLL_INTERVAL_ARG,
]
_CONSUMER_ARGS = [*_STREAM_ARGS, _argument("--store", required=True), _BATCH_SIZE_ARG]
_COMMANDS: dict[Command, list] = {
    _discover: [*_CORPUS_ARGS, _OUTPUT_ARG],
    _parse: [*_CORPUS_ARGS, _PATHS_ARG, _OUTPUT_ARG],
    _publish: [
        *_CORPUS_ARGS,
        _PATHS_ARG,
        _argument("--topics", help=_TOPICS_HELP),
        _argument(
            "--dry-run",
            action="store_true",
            help="validate and count, but send nothing",
        ),
    ],
    _consume_documents: [
        *_CONSUMER_ARGS,
        _argument("--topic", default=topics.METADATA),
        _argument("--starting-offsets", default=EARLIEST),
    ],
    _consume_graph: _CONSUMER_ARGS,
    _monitor_graph: [
        *_CONSUMER_ARGS,
        _argument("--progress", required=True, help="the folder of the progress table"),
        _argument(
            "--rejects", required=True, help=f"the dead letters' topics: {_TOPICS_HELP}"
        ),
    ],
    _track_publications: [
        *_STREAM_ARGS,
        _argument("--output", required=True, help="the folder of the reports"),
        _argument(
            "--timeout", type=float, default=60, help="seconds, by the log's own time"
        ),
        _argument(
            "--forget-after",
            type=float,
            default=topics.POLICIES[topics.METADATA].retention_days,
            help="days for which a completed publication's ids are kept",
        ),
    ],
    _index: [*_CORPUS_ARGS, _INDEX_ARG, _DOCUMENTS_ARG, _AS_OF_ARG, _BATCH_SIZE_ARG],
    _reindex: [
        _EDITS_ARG,
        _INDEX_ARG,
        _DOCUMENTS_ARG,
        _POLL_INTERVAL_ARG,
        _BATCH_SIZE_ARG,
    ],
    _sync: [
        _argument("corpus", help="a checkout folder"),
        _CORPUS_ARGS[1],
        _argument(
            "--folder", default="", help="rescan only this folder of the checkout"
        ),
        _INDEX_ARG,
        _DOCUMENTS_ARG,
        _BATCH_SIZE_ARG,
    ],
    _compare_stores: [_INDEX_ARG, _DOCUMENTS_ARG],
    _bucket_graph: [
        _DATA_ARG,
        _OUTPUT_ARG,
        _argument(
            "--buckets", type=_positive, help="by default as many as the edges call for"
        ),
    ],
    _reconcile: [
        _argument("graph", help="the output of bucket-graph"),
        _argument("documents", help="the exported documents, as Parquet"),
        _OUTPUT_ARG,
    ],
    _verify_graph: [_INDEX_ARG],
    _checkpoints: [_argument("folders", nargs="+")],
    _snapshot: [
        *map(_argument, ("path", "--repo-id", "--file-id")),
        _INDEX_ARG,
        _DOCUMENTS_ARG,
        _OUTPUT_ARG,
    ],
    _verify_replay: [
        *(
            _argument(f"--{p.replace('_', '-')}", required=p != OPTIONAL_PHASE)
            for p in PHASES
        ),
        _OUTPUT_ARG,
    ],
    _experiment: [*_CORPUS_ARGS, _EDITS_ARG, _INDEX_ARG],
    _query: [
        _argument(
            "name",
            choices=get_named_queries(),
            metavar="NAME",
            help="one of: %(choices)s",
        ),
        _DATA_ARG,
        _argument("--output", help="a folder that receives the whole result"),
    ],
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="codeweft", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for add_argument in arguments:
            add_argument(subparser)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if (spark := SparkSession.getActiveSession()) is None:
        spark = build_session()
        spark.sparkContext.setLogLevel("WARN")
    try:
        return int(args.run(spark, args) or Status.PASSED)
    except (CodeweftError, AnalysisException, OSError, ValueError) as error:
        print(f"codeweft: {error}", file=sys.stderr)
        return int(
            Status.FAILED if isinstance(error, CodeweftError) else Status.UNUSABLE
        )
