"""The streaming router, with optional throttling, ordering, verification and metrics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicyard.operators.routing import (
    Route,
    classify_messages,
    gather,
    select_outgoing_messages,
)
from topicyard.sources import files
from topicyard.sources.topics import Topics
from topicyard.streaming.job import (
    count_committed_batches,
    start_query,
    get_writer_name,
)
from topicyard.streaming.meter import RouterMeter
from topicyard.streaming.throttle import Throttle
from topicyard.streaming.verifier import VerdictBoardStore, VerdictFeed, Verifier


@dataclass(frozen=True)
class RouterSettings:
    """Configuration for a router.

    Attributes:
        route: The rule that maps messages to topics.
        consumer_id: The ID under which source offsets are checkpointed.
        strict: Fail on an invalid message instead of quarantining it.
        gather: Repartition each batch by topic, for fewer and larger files with many topics.
        max_in_flight: The maximum number of rows written at a time per source partition.
        ordered: Preserve each source partition's order within every topic. The source must deliver
            its partitions in offset order across batches, as a log does.
        verify: Read the target topics back and check them against the source.
        verify_values: The keys whose topics are verified; defaults to those listed in the route.
        parity: Verify using the even-count rule instead of one-to-one matching.
        each_verdict: Verify, and also store a verdict after every message.
        meter: Collect source and sink metrics, and report throughput.
    """

    route: Route
    consumer_id: str = "consumer_1"
    strict: bool = False
    gather: bool = False
    max_in_flight: int | None = None
    ordered: bool = False
    verify: bool = False
    verify_values: Sequence[str] | None = None
    parity: bool = False
    each_verdict: bool = False
    meter: bool = False

    def __post_init__(self) -> None:
        if self.max_in_flight is not None and self.max_in_flight < 1:
            raise ValueError("the cap must be at least 1")

    @property
    def verified_route(self) -> Route:
        if self.verify_values is None:
            return self.route
        return replace(self.route, values=self.verify_values)


class RouterStatus:
    """The last reported status of a consumer's router, readable whether or not it is running."""

    def __init__(self, spark: SparkSession, state_dir: str, consumer_id: str) -> None:
        consumer_dir = files.partition_path(state_dir, "consumer", consumer_id)
        self._boards = VerdictBoardStore(spark, f"{consumer_dir}/verifier")
        self._meter = RouterMeter(spark, f"{consumer_dir}/meter")

    def lines(self) -> Iterator[str]:
        """Yield the verdict report lines, followed by the throughput lines."""
        yield from self._boards.lines()
        yield from self._meter.lines()

    def all_verified(self) -> bool:
        return self._boards.all_verified()


class Router:
    """Routes a stream of messages to topics based on their content, leaving payloads unchanged.

    Plain routing needs one stage and no shuffle. The verifier runs as a separate query with its own
    offsets, so it checks what was actually written and does not affect the metrics. ``show`` is
    called with each line of every new verdict and throughput report.
    """

    def __init__(
        self,
        source: DataFrame,
        targets: Topics,
        settings: RouterSettings,
        state_dir: str,
        show: Callable[[str], None] | None = None,
    ) -> None:
        self._spark = source.sparkSession
        self._source = source
        self._targets = targets
        self._settings = settings
        self._show = show
        self._state_dir = files.partition_path(
            state_dir, "consumer", settings.consumer_id
        )
        self._routing_dir = f"{self._state_dir}/router"
        self.verifier: Verifier | None = None
        self.meter: RouterMeter | None = None
        if settings.verify or settings.each_verdict:
            self.verifier = self._verify(
                targets.as_found().stream(settings.verified_route.topics)
            )
        if settings.meter:
            self.meter = RouterMeter(self._spark, f"{self._state_dir}/meter")

    def catch_up(self) -> None:
        """Route all available messages, verify them if enabled, then stop."""
        started_at = datetime.now(timezone.utc)
        n_prior_batches = count_committed_batches(self._spark, self._routing_dir)
        with self._routing(every=None) as query:
            query.awaitTermination()
        if not self.verifier:
            return
        if (
            n_batches := count_committed_batches(self._spark, self._routing_dir)
            - n_prior_batches
        ) > 1:
            # The target topics are smaller than the source. At the same read rate they would run
            # ahead, and their unmatched messages would accumulate in the pending set.
            topics = self._settings.verified_route.topics
            target_stream = self._targets.as_found().stream_in_step(
                topics, started_at, n_batches
            )
            self.verifier = self._verify(target_stream)
        self.verifier.catch_up()

    @contextmanager
    def running(self, every: str = "10 seconds") -> Iterator[list[StreamingQuery]]:
        """Yield a list of the router query and any verifier query, stopping them on exit."""
        with ExitStack() as stack:
            queries = [stack.enter_context(self._routing(every))]
            if self.verifier:
                queries.append(self.verifier.start(every))
                stack.callback(queries[-1].stop)
            yield queries

    def _verify(self, target_stream: DataFrame) -> Verifier:
        settings = self._settings
        return (VerdictFeed if settings.each_verdict else Verifier)(
            self._source,
            target_stream,
            settings.verified_route,
            f"{self._state_dir}/verifier",
            parity=settings.parity,
            show=self._show,
        )

    @contextmanager
    def _routing(self, every: str | None) -> Iterator[StreamingQuery]:
        settings = self._settings
        writer_name = get_writer_name(self._spark, self._routing_dir)
        throttle = Throttle(self._spark, self._routing_dir, settings.max_in_flight)

        def write_in_steps(batch: DataFrame, batch_id: int) -> None:
            # A plain routing run may have written the first batch just before it crashed.
            if throttle.has_begun() or not self._targets.finish_streamed(
                writer_name, batch_id
            ):
                throttle.run(
                    batch,
                    batch_id,
                    partial(self._write_step, writer=f"{writer_name}-steps"),
                )

        # Keep writing in steps if any earlier run did, as a batch may be only partially written.
        if (
            settings.meter
            or settings.ordered
            or settings.max_in_flight
            or throttle.has_begun()
        ):
            writer = self._source.writeStream.foreachBatch(write_in_steps)
        else:
            writer = self._targets.stream_writer(
                select_outgoing_messages(self._classify(self._source)), writer_name
            )
        query = start_query(writer, self._routing_dir, every)
        try:
            yield query
        finally:
            query.stop()

    def _classify(self, messages: DataFrame) -> DataFrame:
        route = self._settings.route
        strict = self._settings.strict
        classified = classify_messages(
            messages, route, strict=strict, can_hold=self._targets.can_hold
        )
        # Repartition before metering: metrics observed upstream of an empty shuffle are lost.
        return gather(classified, "topic") if self._settings.gather else classified

    def _write_step(self, messages: DataFrame, step: int, writer: str) -> None:
        targets = self._targets
        append = (
            targets.append_in_order if self._settings.ordered else targets.append_step
        )
        write = partial(append, writer=writer, step=step)
        classified = self._classify(messages)
        if not self.meter:
            write(select_outgoing_messages(classified))
            return
        self.meter.measure(step, classified, write)
        if self._show:
            for line in self.meter.lines():
                self._show(line)
