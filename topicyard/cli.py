"""Command-line interface. Run with ``python -m topicyard <command>`` or via ``spark-submit``."""

import argparse
import pkgutil
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

from topicyard.jobs.audit import verify_delivery
from topicyard.jobs.metering import report_throughput
from topicyard.jobs.routing import backfill, redrive
from topicyard.operators.decode import MESSAGE_RECORD, RecordSchema
from topicyard.operators.routing import DEFAULT_SOURCE_TOPIC, Route, rebalance
from topicyard.operators.sessions import IDLE_GAP
from topicyard.session import build_session
from topicyard.sources import files
from topicyard.sources.kafka import open_topics
from topicyard.sources.tables import DELIVERY_LOG
from topicyard.sources.topics import FolderTopics
from topicyard.streaming.router import Router, RouterSettings, RouterStatus


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    args.run(args)


def _route(args: argparse.Namespace) -> None:
    """Forward a source topic to the target topics. Exits with status 1 if one ends unverified."""
    route = _build_route(args)
    settings = RouterSettings(
        replace(route, values=None, digits_only=True) if args.all else route,
        consumer_id=args.consumer_id,
        strict=args.strict,
        gather=args.gather,
        max_in_flight=args.max_in_flight,
        ordered=args.ordered,
        verify=args.verify,
        verify_values=route.values,
        parity=args.parity,
        each_verdict=args.each_verdict,
        meter=args.meter,
    )
    spark = build_session()
    source = open_topics(
        spark, args.source, options={"groupIdPrefix": args.consumer_id}
    )
    stream = (source.as_found() if args.skip_lost else source).stream(
        [args.source_topic]
    )
    if args.tasks is not None:
        stream = rebalance(stream, args.tasks)
    router = Router(
        stream, open_topics(spark, args.targets), settings, args.state_dir, _show
    )
    router.catch_up()
    if args.every:
        spark.streams.resetTerminated()
        with router.running(args.every):
            spark.streams.awaitAnyTermination()
    if (
        router.verifier
        and not RouterStatus(spark, args.state_dir, args.consumer_id).all_verified()
    ):
        raise SystemExit(1)


def _status(args: argparse.Namespace) -> None:
    """Show a router's stored board and rates. Exits with status 1 if a topic is unverified."""
    spark = build_session()
    if not files.exists(
        spark, files.partition_path(args.state_dir, "consumer", args.consumer_id)
    ):
        raise SystemExit(
            f"{args.state_dir} holds nothing of the consumer {args.consumer_id}"
        )
    status = RouterStatus(spark, args.state_dir, args.consumer_id)
    for line in status.lines():
        _show(line)
    if not status.all_verified():
        raise SystemExit(1)


def _redrive(args: argparse.Namespace) -> None:
    """Route the quarantined messages of a folder again, under corrected settings."""
    route = replace(_build_route(args), digits_only=args.digits_only)
    spark = build_session()
    redrive(
        FolderTopics(spark, args.quarantine), route, open_topics(spark, args.targets)
    )


def _backfill(args: argparse.Namespace) -> None:
    """Route stored days of a source topic into a folder, replacing what it held for them."""
    route, spark = _build_route(args), build_session()
    source_df = open_topics(spark, args.source).read([args.source_topic])
    backfill(
        source_df,
        route,
        FolderTopics(spark, args.targets),
        args.first_day,
        args.last_day,
    )


def _verify(args: argparse.Namespace) -> None:
    """Audit the target topics and print the verdicts. Exits with status 1 if any fails."""
    route, spark = _build_route(args), build_session()
    source_df = open_topics(spark, args.source).read([args.source_topic])
    target_df = open_topics(spark, args.targets).as_found().read(route.topics)
    all_verified = True
    for verdict in verify_delivery(
        source_df, target_df, route, args.report_dir
    ).toLocalIterator():
        print(verdict.line)
        all_verified &= verdict.verified
    if not all_verified:
        raise SystemExit(1)


def _throughput(args: argparse.Namespace) -> None:
    """Report records and bytes per second from a delivery log."""
    log_df = build_session().read.schema(DELIVERY_LOG.schema).parquet(args.log)
    report_throughput(log_df, args.report_dir, timedelta(seconds=args.idle_seconds))


def _plan(args: argparse.Namespace) -> None:
    """Run a ready-made plan over a folder of tables, and store or show its result."""
    module, _, function = args.name.partition(".")
    plan = pkgutil.resolve_name(f"topicyard.plans.{module}:{function}")
    result = plan(build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _show(line: str) -> None:
    print(line, flush=True)


def _build_route(args: argparse.Namespace) -> Route:
    schema = (
        RecordSchema.from_avro(args.schema.read_text())
        if args.schema
        else MESSAGE_RECORD
    )
    values = None if args.values is None else args.values.split(",")
    return Route(args.field, args.prefix, values, schema=schema)


def _parser() -> argparse.ArgumentParser:
    address_help = "a folder of topics, or kafka://host:port"
    source_options, routing_options, consumer_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    consumer_options.add_argument(
        "--state-dir", required=True, help="for positions and reports"
    )
    consumer_options.add_argument("--consumer-id", default=RouterSettings.consumer_id)
    source_options.add_argument("--source", required=True, help=address_help)
    source_options.add_argument("--source-topic", default=DEFAULT_SOURCE_TOPIC)
    routing_options.add_argument("--targets", required=True, help=address_help)
    routing_options.add_argument(
        "--field", default=Route.field, help="the record field to route on"
    )
    routing_options.add_argument(
        "--prefix", default=Route.prefix, help="the start of every topic name"
    )
    routing_options.add_argument(
        "--values", help="the keys to route and verify, separated by commas"
    )
    routing_options.add_argument(
        "--schema", type=Path, help="an .avsc file of int and string fields"
    )

    parser = argparse.ArgumentParser(
        prog="topicyard",
        fromfile_prefix_chars="@",
        epilog="@FILE reads settings from a file with one --option=value per line.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    route_parser = add_command(
        "route", _route, source_options, routing_options, consumer_options
    )
    route_parser.add_argument(
        "--all", action="store_true", help="also route unlisted digits-only keys"
    )
    route_parser.add_argument(
        "--strict", action="store_true", help="fail at a bad message"
    )
    route_parser.add_argument(
        "--skip-lost", action="store_true", help="pass over expired source messages"
    )
    route_parser.add_argument(
        "--gather", action="store_true", help="shuffle by topic, for larger files"
    )
    route_parser.add_argument(
        "--ordered", action="store_true", help="keep each source partition's order"
    )
    route_parser.add_argument(
        "--verify", action="store_true", help="read the topics back and check them"
    )
    route_parser.add_argument(
        "--parity", action="store_true", help="check by the even-count rule"
    )
    route_parser.add_argument(
        "--each-verdict", action="store_true", help="store a verdict per message"
    )
    route_parser.add_argument("--meter", action="store_true", help="report throughput")
    route_parser.add_argument(
        "--max-in-flight", type=int, help="cap a partition's rows per write"
    )
    route_parser.add_argument(
        "--tasks", type=int, help="spread a narrow source over this many tasks"
    )
    route_parser.add_argument(
        "--every", help="keep running, e.g. '10 seconds'; else stop when caught up"
    )

    add_command("status", _status, consumer_options)

    redrive_parser = add_command("redrive", _redrive, routing_options)
    redrive_parser.add_argument(
        "--quarantine", required=True, help="the folder of topics that holds it"
    )
    redrive_parser.add_argument(
        "--digits-only", action="store_true", help="keep other keys in quarantine"
    )

    backfill_parser = add_command(
        "backfill", _backfill, source_options, routing_options
    )
    backfill_parser.add_argument("--first-day", type=date.fromisoformat)
    backfill_parser.add_argument("--last-day", type=date.fromisoformat)

    add_command("verify", _verify, source_options, routing_options).add_argument(
        "--report-dir", required=True
    )

    throughput_parser = add_command("throughput", _throughput)
    throughput_parser.add_argument(
        "--log", required=True, help="the delivery log, in Parquet"
    )
    throughput_parser.add_argument("--report-dir", required=True)
    throughput_parser.add_argument(
        "--idle-seconds", type=float, default=IDLE_GAP.total_seconds()
    )

    plan_parser = add_command("plan", _plan)
    plan_parser.add_argument(
        "name", help="module and function, e.g. audit.reconcile_all_topics"
    )
    plan_parser.add_argument("data_dir")
    plan_parser.add_argument("--output", help="a new folder for the result")
    return parser
