"""Command-line interface. See ``python -m wickmill --help`` for usage."""

import argparse
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wickmill.audits.liveness import check_liveness
from wickmill.folders import Folder
from wickmill.functions.naming import TABLE_NAMES
from wickmill.jobs.backfill import backfill_all, decode_valid_history, resume
from wickmill.jobs.catch_up import get_deployment_backlog, get_history_index
from wickmill.jobs.collector import (
    InvalidSettings,
    get_notification_folder,
    create_deployment_settings,
    run_collector,
    validate_and_get_markets,
)
from wickmill.jobs.maintenance import publish_restatement, repair_gaps_from_index
from wickmill.jobs.rebalance import build_collector_settings, rebalance
from wickmill.operators.bars import history_bars
from wickmill.operators.decode import filter_bars
from wickmill.plans.catalogue import PLANS
from wickmill.plans.inputs import read_parsed_live
from wickmill.schemas import MARKETS
from wickmill.scratch import write_table
from wickmill.session import build_session
from wickmill.sources.landing import FILE_FORMATS, read_history_files
from wickmill.sources.snapshots import SnapshotStore
from wickmill.sources.tables import read_table
from wickmill.sources.warehouse import Warehouse
from wickmill.streaming.admission import BATCH_ROWS, declare_feed_watermark
from wickmill.streaming.barrier import WaitPolicy


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    collector, query = run_collector(
        spark,
        args.market,
        args.assets,
        args.intervals,
        args.destination,
        history=args.history,
        live_inbox=args.live_inbox,
        refetch_inbox=args.refetch_inbox,
        every=args.every,
        batch_rows=args.batch_rows,
        wait=WaitPolicy(args.wait_seconds, args.wait_for_both_feeds),
    )
    query.awaitTermination()
    print(f"appended {collector.writes().agg(F.sum('bar_count')).first()[0] or 0} bars")
    if collector.barrier.is_holding():
        buffered_count, last_seq = (
            collector.barrier.held().agg(F.count("*"), F.max("seq")).first()
        )
        print(f"{buffered_count} arrivals up to seq {last_seq} wait for the other feed")
    for stopped_run in collector.intake.stopped_runs().toLocalIterator():
        print(
            f"run {stopped_run.run_id} stopped at message {stopped_run.stop_seq}: {stopped_run.stop_kind}"
        )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    declare_feed_watermark(
        get_notification_folder(Folder(spark, args.destination), [args.market]),
        args.through,
    )


def _backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = args.market, args.assets, args.intervals
    backlog_df = get_deployment_backlog(
        Folder(spark, args.destination), *settings, args.history, args.format
    )
    for series in backlog_df.orderBy("symbol").toLocalIterator():
        print(
            f"{series.symbol}: {series.minutes_due} minutes due after {series.resume_point}"
        )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    settings_df = create_deployment_settings(
        spark, args.market, args.assets, args.intervals
    )
    warehouse = Warehouse(
        Folder(spark, args.destination), validate_and_get_markets(settings_df)
    )
    load_id = resume(
        settings_df, get_history_index(warehouse, args.history, args.format), warehouse
    )
    print(f"appended {warehouse.loaded_by(load_id).count()} bars")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(Folder(spark, args.destination))
    history_df = decode_valid_history(
        read_history_files(spark, args.history, args.format),
        warehouse.folder / "quarantine",
    )
    print(
        f"appended {warehouse.loaded_by(backfill_all(history_df, warehouse)).count()} bars"
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(Folder(spark, args.destination))
    history_index = get_history_index(warehouse, args.history, args.format)
    load_id = repair_gaps_from_index(
        history_index, warehouse, warehouse.folder / "quarantine"
    )
    print(f"appended {warehouse.loaded_by(load_id).count()} bars")


def _open_snapshots(spark: SparkSession, args: argparse.Namespace) -> SnapshotStore:
    return SnapshotStore(Warehouse(Folder(spark, args.destination)))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(Folder(spark, args.destination))
    compacted_date_count = warehouse.compact()
    SnapshotStore(warehouse).publish()
    print(f"compacted {compacted_date_count} dates")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    print(f"version {_open_snapshots(spark, args).publish()} is current")


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    recomputed_df = history_bars(
        decode_valid_history(read_history_files(spark, args.history, args.format))
    )
    print(
        f"version {publish_restatement(recomputed_df, _open_snapshots(spark, args))} is current"
    )


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    print(f"version {_open_snapshots(spark, args).roll_back(args.version)} is current")


def _versions(spark: SparkSession, args: argparse.Namespace) -> None:
    for version, reason in _open_snapshots(spark, args).history():
        print(f"{version}: {reason}")


def _list_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in _open_snapshots(spark, args).paths(args.table, args.version, args.date):
        print(path)


def _count_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshots = _open_snapshots(spark, args)
    end_version = snapshots.current() if args.until is None else args.until
    changes_df = write_table(
        snapshots.changed_bars(args.since, end_version), Folder(spark, args.output)
    )
    print(
        f"{changes_df.count()} bars differ between versions {args.since} and {end_version}"
    )


def _list_unneeded_files(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in _open_snapshots(spark, args).unneeded_files(args.oldest_version):
        print(path)


def _rebalance(spark: SparkSession, args: argparse.Namespace) -> None:
    runs_df = read_table(spark, args.data_dir, "collector_runs")
    messages_df = filter_bars(read_parsed_live(spark, args.data_dir))
    settings_df = build_collector_settings(
        rebalance(runs_df, messages_df, Folder(spark, args.output))
    )
    print(f"wrote the settings of {settings_df.count()} collectors")


def _watchdog(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(Folder(spark, args.destination))
    for run in check_liveness(
        warehouse.runs.read(), warehouse.writes.read(), int(time.time())
    ).toLocalIterator():
        print(f"{run.tag}: {run.status}, silent for {run.silent_seconds} s")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = PLANS[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wickmill", description="Collect, store, audit and analyse market price bars."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, requires_history: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("--destination", required=True, help="warehouse folder")
        if requires_history:
            subparser.add_argument(
                "--history", required=True, help="folder of raw history rows"
            )
            subparser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
        subparser.set_defaults(run=handler)
        return subparser

    collect_parser = add_command(
        "collect",
        _collect,
        "start or resume: catch up from history, and follow the live feed",
    )
    for deployment_parser in (
        collect_parser,
        add_command(
            "resume",
            _resume,
            "append the bars of some history that lie after the stored ones",
            True,
        ),
        add_command(
            "backlog",
            _backlog,
            "tell how many landed minutes lie after the stored bars",
            True,
        ),
    ):
        deployment_parser.add_argument("--market", required=True, help="spot or perp")
        deployment_parser.add_argument(
            "--assets", required=True, help="comma-separated, such as AAA,BBB"
        )
        deployment_parser.add_argument(
            "--intervals", default="5m,1h", help="5m, 1h or both (default)"
        )
    collect_parser.add_argument(
        "--history", required=True, help="folder in which raw history rows land"
    )
    collect_parser.add_argument(
        "--live-inbox", required=True, help="folder in which live messages land"
    )
    collect_parser.add_argument(
        "--refetch-inbox", help="a second folder in which history rows land"
    )
    collect_parser.add_argument(
        "--every",
        help="keep running and look for files this often, such as '10 seconds'",
    )
    collect_parser.add_argument(
        "--batch-rows",
        type=int,
        default=BATCH_ROWS,
        help="rows of a backlog to commit at a time",
    )
    collect_parser.add_argument(
        "--wait-seconds",
        type=int,
        default=WaitPolicy().seconds,
        help="how long a series waits for history",
    )
    collect_parser.add_argument(
        "--wait-for-both-feeds",
        action="store_true",
        help="take nothing until both have passed it",
    )
    release_parser = add_command(
        "release", _release, "tell a collector that nothing more will land up to a seq"
    )
    release_parser.add_argument("--market", required=True, choices=MARKETS)
    release_parser.add_argument("--through", required=True, type=int, metavar="SEQ")

    add_command("backfill", _backfill, "store all bars of some history", True)
    add_command(
        "repair",
        _repair,
        "fill holes from the history files that reach into them",
        True,
    )
    add_command(
        "compact",
        _compact,
        "rewrite closed dates into few files without duplicates, and publish them",
    )
    add_command(
        "watchdog", _watchdog, "tell whether each collector has written recently enough"
    )
    add_command(
        "publish", _publish, "publish the tables as a new version, if they have changed"
    )
    add_command(
        "restate",
        _restate,
        "publish bars recomputed from history over the current version",
        True,
    )
    add_command("versions", _versions, "list the published versions")
    roll_back_parser = add_command(
        "roll-back", _roll_back, "publish an earlier version again"
    )
    roll_back_parser.add_argument("--version", required=True, type=int)
    paths_parser = add_command(
        "paths", _list_paths, "list the Parquet files of a published table"
    )
    paths_parser.add_argument("--table", required=True, choices=TABLE_NAMES.values())
    paths_parser.add_argument("--version", type=int, help="by default the current one")
    paths_parser.add_argument(
        "--date",
        action="append",
        help="only this UTC date, such as 2024-01-31; may be repeated",
    )
    changes_parser = add_command(
        "changes",
        _count_changes,
        "write the bars that were added, replaced or removed between two versions",
    )
    changes_parser.add_argument(
        "--since",
        required=True,
        type=int,
        help="the version that the reader has; 0 is empty",
    )
    changes_parser.add_argument(
        "--until", type=int, help="by default the current version"
    )
    changes_parser.add_argument(
        "--output", required=True, help="new folder for the changed bars"
    )
    unneeded_parser = add_command(
        "unneeded",
        _list_unneeded_files,
        "list the data files that nothing reads any more; none is removed",
    )
    unneeded_parser.add_argument(
        "--oldest-version",
        required=True,
        type=int,
        help="the first version to keep readable",
    )

    rebalance_parser = subparsers.add_parser(
        "rebalance",
        help="spread each market's series over its collectors by message load",
    )
    rebalance_parser.add_argument("data_dir", help="folder of recorded tables")
    rebalance_parser.add_argument(
        "--output",
        required=True,
        help="new folder for the assignment and the collectors' settings",
    )
    rebalance_parser.set_defaults(run=_rebalance)

    query_descriptions = "\n".join(
        f"  {name}\n      {plan.__doc__.splitlines()[0]}"
        for name, plan in PLANS.items()
    )
    query_parser = subparsers.add_parser(
        "query",
        help="run a ready-made query",
        epilog=f"queries:\n{query_descriptions}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=PLANS, metavar="name")
    query_parser.add_argument("data_dir", help="folder of recorded tables")
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result; by default its first rows are shown",
    )
    query_parser.set_defaults(run=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(args.master), args)
    except InvalidSettings as exc:
        sys.exit(f"invalid settings: {exc}")


if __name__ == "__main__":
    main()
