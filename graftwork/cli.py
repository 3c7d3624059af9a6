"""The command line: ``python -m graftwork LOCATION COMMAND ...``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwork.functions.times import local_now
from graftwork.operators import trees
from graftwork.operators.documents import COMMIT_LOG, REPORT, SECURITY_LOG
from graftwork.operators.journal import EVENT_TYPES
from graftwork.plans import (
    arrivals,
    cve_jobs,
    cycles,
    exchange,
    exports,
    fix_jobs,
    listings,
    upkeep,
)
from graftwork.plans.quarantine import RejectedInputError
from graftwork.queries.catalog import discover_queries
from graftwork.session import build_session
from graftwork.sources.landing import read_rows
from graftwork.sources.repositories import read_checkout, read_tags
from graftwork.sources.schemas import (
    CONFIG_STAR_SCHEMAS,
    CVE_STAR_SCHEMAS,
    FIX_STAR_SCHEMAS,
    SCHEMAS,
)
from graftwork.sources.snapshots import Replace, Snapshot, StaleSnapshotError
from graftwork.streaming import ledgers, monitors
from graftwork.streaming.feeds import Feed

EXPORTS = {"fixes": exchange.export_fixes, "cves": exchange.export_cve_fixes}
IMPORTS = {
    "fixes": (FIX_STAR_SCHEMAS, exchange.import_fixes),
    "cves": (CVE_STAR_SCHEMAS, exchange.import_cve_fixes),
    "configs": (CONFIG_STAR_SCHEMAS, exchange.import_configs),
}
STREAMS = (
    "files",
    "reports",
    "logs",
    "resolutions",
    "prunes",
    "progress",
    "health",
    "alerts",
)

SHARED_ARGUMENTS = {
    "files": {
        "nargs": "+",
        "help": "text files or folders of them, in order of arrival",
    },
    "answers": {"help": "Parquet rows of seq, fix_id, answer, answered"},
    "resolutions": {"help": "Parquet rows of seq, item_id, fixed_by, recorded"},
    "--tree": {"help": "Parquet tree lines; by default the location's own tree_lines"},
    "--strict": {
        "action": "store_true",
        "help": "fail on unusable input, publishing nothing",
    },
}

_JOURNAL_ORDER = ("ledger", "event", "doc_seq", "line_no", "id")


def load_reports(store: Snapshot, args: Namespace) -> DataFrame:
    """Load pending-fix reports into the fix ledger, and list what was left out."""
    numbered, docs = arrivals.read_sequenced_documents(store, args.files, REPORT)
    return _summarize_job_events(
        store, fix_jobs.load_reports(numbered, docs, args.now, args.strict), docs
    )


def work(store: Snapshot, args: Namespace) -> DataFrame:
    """Show the backlog, or the pending fixes of one subsystem and branch."""
    return listings.work(
        store, args.subsys, args.branch, args.oneline, _get_patch_folder(args)
    )


def answer(store: Snapshot, args: Namespace) -> None:
    """Apply a table of answers to the fix ledger."""
    fix_jobs.apply_answers(
        store, read_rows(store.spark, args.answers, "review_answers")
    )


def done(store: Snapshot, args: Namespace) -> None:
    """Mark the fixes with these ids as done."""
    answers = _create_edits_df(
        store, "review_answers", [(fix_id, "y") for fix_id in args.ids]
    )
    fix_jobs.apply_answers(store, answers)


def prune(store: Snapshot, args: Namespace) -> DataFrame:
    """Drop the fixes that their branch carries or blacklists, and list them with the evidence."""
    pruned = fix_jobs.prune(store, _load_tree(store, args))
    _print_result(pruned.read("prune_summary").orderBy("kind"))
    return pruned.since(store).read("dropped_fixes").orderBy("branch", "id")


def refresh_fixes(store: Snapshot, args: Namespace) -> DataFrame:
    """Apply answers, load reports and prune in one step."""
    answers = read_rows(store.spark, args.answers, "review_answers")
    numbered, docs = arrivals.read_sequenced_documents(store, args.files, REPORT)
    refreshed = fix_jobs.refresh(
        numbered, answers, docs, _load_tree(store, args), args.now, args.strict
    )
    _print_result(_summarize_job_events(store, refreshed, docs), args.show)
    return refreshed.read("backlog_changes")


def load_logs(store: Snapshot, args: Namespace) -> DataFrame:
    """Load security-check logs into the security ledger, and list what was left out."""
    numbered, docs = arrivals.read_sequenced_documents(store, args.files, SECURITY_LOG)
    loaded = cve_jobs.load_logs(
        numbered, _load_tree(store, args), docs, args.now, args.strict
    )
    return _summarize_job_events(store, loaded, docs)


def open_items(store: Snapshot, args: Namespace) -> DataFrame:
    """List the open security items, after recording fixes if any are given."""
    if args.record:
        resolutions = read_rows(store.spark, args.record, "cve_resolutions")
        store = cve_jobs.record_resolutions(store, resolutions)
    return listings.cve_worklist(store)


def fixed(store: Snapshot, args: Namespace) -> DataFrame:
    """Record the branch commit that closed one security item, and list those still open."""
    resolution = _create_edits_df(store, "cve_resolutions", [(args.id, args.commit)])
    return listings.cve_worklist(cve_jobs.record_resolutions(store, resolution))


def refresh_items(store: Snapshot, args: Namespace) -> DataFrame:
    """Load logs, record fixes and list the open security items in one step."""
    resolutions = read_rows(store.spark, args.resolutions, "cve_resolutions")
    numbered, docs = arrivals.read_sequenced_documents(store, args.files, SECURITY_LOG)
    tree = _load_tree(store, args)
    refreshed = cve_jobs.refresh(
        numbered, tree, docs, resolutions, args.now, args.strict
    )
    _print_result(_summarize_job_events(store, refreshed, docs), args.show)
    return listings.cve_worklist(refreshed)


def cycle(store: Snapshot, args: Namespace) -> DataFrame:
    """Refresh both ledgers in one step, once for each name of a run."""
    numbered, reports = arrivals.read_sequenced_documents(store, args.reports, REPORT)
    numbered, logs = arrivals.read_sequenced_documents(
        numbered, args.logs, SECURITY_LOG
    )
    docs = reports.unionByName(logs)
    answers = read_rows(store.spark, args.answers, "review_answers")
    resolutions = read_rows(store.spark, args.resolutions, "cve_resolutions")
    inputs = docs, answers, resolutions, _load_tree(store, args)
    finished = cycles.run_cycles(numbered, args.name, *inputs, args.now, args.strict)
    return _summarize_job_events(store, finished, docs)


def journal(store: Snapshot, args: Namespace) -> DataFrame:
    """Show all that jobs have added, skipped, rejected, closed or dropped, and why."""
    return listings.journal(store, args.ledger, args.event, args.branch).orderBy(
        *_JOURNAL_ORDER
    )


def table(store: Snapshot, args: Namespace) -> DataFrame:
    """Show a stored table, such as the receipts of landed files."""
    return store.read(args.name)


def export_queue(store: Snapshot, args: Namespace) -> DataFrame:
    """Write patches, series lines and blacklist entries for the fixes that branches still need."""
    queue = exports.export_queue(
        store, args.target, _get_patch_folder(args), args.subsys, args.branch
    )
    return queue.drop("content").orderBy("branch", "id")


def load_commits(store: Snapshot, args: Namespace) -> DataFrame:
    """Add exported history logs and their diffs to the commit table, and list broken records."""
    numbered, docs = arrivals.read_sequenced_documents(store, args.files, COMMIT_LOG)
    imported, _ = upkeep.import_commit_diffs(numbered, docs, args.strict)
    return upkeep.index_releases(imported).since(store).read("invalid_commit_records")


def load_tags(store: Snapshot, args: Namespace) -> None:
    """Replace the release tags by an exported list."""
    upkeep.index_releases(
        store.publish(release_tags=Replace(read_tags(store.spark, args.list)))
    )


def index(store: Snapshot, args: Namespace) -> None:
    """Store every commit's release, after commits or tags were supplied as plain tables."""
    upkeep.index_releases(store)


def load_tree(store: Snapshot, args: Namespace) -> None:
    """Replace a branch's source tree, or the stable-series tree, by a checked-out folder."""
    repo = trees.SOURCE if args.branch else trees.STABLE
    upkeep.replace_tree(
        store, repo, args.branch, read_checkout(store.spark, args.folder)
    )


def retire(store: Snapshot, args: Namespace) -> None:
    """Retire names and delete every ledger row that uses one."""
    upkeep.retire_names(store, read_rows(store.spark, args.names, "retired_names"))


def compact(store: Snapshot, args: Namespace) -> None:
    """Rewrite both ledgers, merging their small files."""
    upkeep.compact_ledgers(store)


def export_star(store: Snapshot, args: Namespace) -> None:
    """Export a ledger in star form."""
    EXPORTS[args.what](store, Snapshot.latest(store.spark, args.target))


def import_star(store: Snapshot, args: Namespace) -> None:
    """Import a ledger or the build configuration from star form."""
    tables, job = IMPORTS[args.what]
    job(exchange.read_star(store.spark, args.source, tables), store)


def search(store: Snapshot, args: Namespace) -> DataFrame:
    """Search the trees for a regular expression."""
    return trees.search_tree(
        _load_tree(store, args),
        args.pattern,
        args.globs,
        args.repo,
        args.branches,
        args.files_only,
    )


def stream(store: Snapshot, args: Namespace) -> None:
    """Follow a landing folder of raw files or of Parquet files."""
    spark, location = store.spark, store.location
    feed = Feed(args.landing, args.checkpoint, args.files_per_batch, args.interval)
    match args.what:
        case "files":
            tree = _load_tree(store, args)
            running = ledgers.stream_raw_files(
                spark, feed, location, tree, args.now, args.by_name
            )
        case "reports":
            running = ledgers.stream_reports(spark, feed, location, args.now)
        case "logs":
            running = ledgers.stream_logs(
                spark, feed, location, _load_tree(store, args), args.now
            )
        case "resolutions":
            running = ledgers.stream_resolutions(spark, feed, location)
        case "prunes":
            running = ledgers.stream_prunes(spark, feed, location)
        case "progress":
            running = monitors.stream_todo_progress(
                spark, feed, location, store.read("fixes")
            )
        case "health":
            running = monitors.stream_feed_health(spark, feed, location)
        case "alerts":
            commits = store.read("commits")
            tree = _load_tree(store, args)
            running = monitors.stream_followup_alerts(
                spark, feed, location, commits, tree
            )
    running.awaitTermination()


def query(store: Snapshot, args: Namespace) -> DataFrame:
    """Run a ready-made query. The location is not changed."""
    run = discover_queries()[args.name]
    offered = {"now": args.now or local_now(), "patch_folder": args.patch_folder}
    taken = inspect.signature(run).parameters
    options = {
        name: value for name, value in offered.items() if value and name in taken
    }
    return run(store.spark, store.location, **options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="graftwork", description="Track backports of upstream fixes."
    )
    parser.add_argument("location", help="the folder that holds the tables")
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, help="print only this many rows instead of all"
    )
    parser.add_argument(
        "--now", type=datetime.fromisoformat, help="take this as the present"
    )
    parser.add_argument(
        "--patch-folder",
        type=lambda name: name.rstrip("/") + "/",
        help=f"the main patch folder of the source trees, such as {trees.MAIN_PATCH_FOLDER}",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: str) -> Callable:
        added = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        added.set_defaults(run=run)
        for name in shared:
            added.add_argument(name, **SHARED_ARGUMENTS[name])
        return added.add_argument

    command(load_reports, "files", "--strict")
    command(answer, "answers")
    command(prune, "--tree")
    command(refresh_fixes, "answers", "files", "--tree", "--strict")
    command(load_logs, "files", "--tree", "--strict")
    command(refresh_items, "resolutions", "files", "--tree", "--strict")
    command(load_commits, "files", "--strict")
    command(compact)
    command(index)

    argument = command(cycle, "answers", "resolutions", "--tree", "--strict")
    argument("name", help="a name for this run, such as its date")
    argument("--reports", default=[], **SHARED_ARGUMENTS["files"])
    argument("--logs", default=[], **SHARED_ARGUMENTS["files"])

    argument = command(journal)
    argument("--ledger", choices=("fix", "cve"))
    argument("--event", choices=EVENT_TYPES)
    argument("--branch")

    argument = command(table)
    argument("name", choices=sorted(SCHEMAS), metavar="name")

    argument = command(export_queue)
    argument("target", help="a new folder")
    argument("--subsys")
    argument("--branch")

    argument = command(work)
    argument("subsys", nargs="?")
    argument("branch", nargs="?")
    argument(
        "--oneline", action="store_true", help="one line per fix instead of its dossier"
    )

    argument = command(done)
    argument("ids", nargs="+", type=int)

    argument = command(fixed)
    argument("id", type=int)
    argument("commit")

    argument = command(load_tags)
    argument("list", help="lines of tag name, commit hash and seconds since 1970")

    argument = command(load_tree)
    argument("folder")
    argument("branch", help="the product branch, or '' for the stable-series tree")

    argument = command(open_items)
    argument("--record", **SHARED_ARGUMENTS["resolutions"])

    argument = command(retire)
    argument("names", help="Parquet rows of kind, name")

    argument = command(export_star)
    argument("what", choices=EXPORTS)
    argument("target")

    argument = command(import_star)
    argument("what", choices=IMPORTS)
    argument("source", help="a location or an SQLite file")

    argument = command(search, "--tree")
    argument("pattern")
    argument("--globs", nargs="+", default=["*"])
    argument("--repo", default=trees.SOURCE)
    argument("--branches", nargs="+")
    argument("--files-only", action="store_true")

    argument = command(stream, "--tree")
    argument("what", choices=STREAMS)
    argument("landing")
    argument("checkpoint")
    argument("--files-per-batch", type=int)
    argument(
        "--by-name",
        action="store_true",
        help="order raw files by name instead of by time",
    )
    argument(
        "--interval",
        help="such as '1 minute'; without it, stop when all files are read",
    )

    argument = command(query)
    argument("name", choices=sorted(discover_queries()), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("graftwork").setLevel(logging.INFO)
    try:
        result = args.run(Snapshot.latest(build_session(), args.location), args)
    except (
        FileNotFoundError,
        FileExistsError,
        RejectedInputError,
        StaleSnapshotError,
    ) as error:
        raise SystemExit(f"graftwork: {error}") from None
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        _print_result(result, args.show)


def _print_result(result: DataFrame, most_rows: int | None = None) -> None:
    """Print rows as they are fetched: separated by tabs, or field by field if they hold diffs."""
    by_field = "diff" in result.columns
    wanted = result if most_rows is None else result.limit(most_rows + 1)
    rows = wanted.toLocalIterator(prefetchPartitions=True)
    for number, row in enumerate(islice(rows, most_rows)):
        values = ["-" if value is None else str(value) for value in row]
        if by_field:
            print(*map("{}: {}".format, result.columns, values), "", sep="\n")
            continue
        if not number:
            print(*result.columns, sep="\t")
        print(*values, sep="\t")
    if list(rows):
        print(f"only the first {most_rows} rows are shown")


def _summarize_job_events(
    before: Snapshot, after: Snapshot, docs: DataFrame
) -> DataFrame:
    """Print how many events of each kind a job caused. Returns what it skipped, rejected or
    dropped, with the file that each line came from."""
    events = listings.journal(after.since(before))
    _print_result(events.groupBy("ledger", "event").count().orderBy("ledger", "event"))
    left_out = events.filter(F.col("event").isin("skipped", "rejected", "dropped"))
    named = left_out.join(docs.select("doc_seq", "name"), "doc_seq", "left")
    return named.orderBy(*_JOURNAL_ORDER).drop("doc_seq")


def _get_patch_folder(args: Namespace) -> str:
    return args.patch_folder or trees.MAIN_PATCH_FOLDER


def _create_edits_df(
    store: Snapshot, table: str, edits: list[tuple[int, str]]
) -> DataFrame:
    rows = [(seq, *edit, local_now()) for seq, edit in enumerate(edits)]
    return store.spark.createDataFrame(rows, SCHEMAS[table])


def _load_tree(store: Snapshot, args: Namespace) -> DataFrame:
    if args.tree:
        return read_rows(store.spark, args.tree, "tree_lines")
    return store.read("tree_lines")
