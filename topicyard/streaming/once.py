"""Route an at-least-once source, deduplicating messages by partition and offset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, zeroifnull

from topicyard.operators.offsets import (
    build_offset_pushdown_filter,
    offset_bitmask,
    bitmap_base_offset,
)
from topicyard.operators.routing import (
    Route,
    classify_messages,
    repartition_for_write,
    select_outgoing_messages,
)
from topicyard.sources.reports import UpsertTable
from topicyard.sources.topics import Topics
from topicyard.streaming.job import StreamJob, get_writer_name
from topicyard.workspace import materialize

_BITMAP_KEY = ("partition_id", "base")


class DeduplicatingRouter(StreamJob):
    """A router that deduplicates by partition and offset, with no time limit.

    ``dropDuplicates`` would keep a state row per message indefinitely, and a watermark would drop
    late messages. Instead, each offset takes one bit in a bitmap table, and a batch reads that
    table only from its own minimum offsets onward.
    """

    def __init__(
        self, source: DataFrame, route: Route, targets: Topics, state_dir: str
    ) -> None:
        super().__init__(source, state_dir)
        self._route = route
        self._targets = targets
        self._seen = UpsertTable(
            self.spark,
            f"{state_dir}/seen",
            "partition_id BIGINT, base BIGINT, bits BIGINT",
            _BITMAP_KEY,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        min_offsets = batch.groupBy("partition_id").agg(
            F.min(bitmap_base_offset()).alias("next_offset")
        )
        seen_bitmaps = self._seen.read(
            batch_id,
            lambda df: df.filter(build_offset_pushdown_filter(min_offsets, "base")),
        )
        # Repartition by bitmap key so that deduplication and the join share one shuffle.
        repartitioned = batch.select("*", bitmap_base_offset()).repartition(
            *_BITMAP_KEY
        )
        with_bitmaps = materialize(
            repartitioned.distinct().join(seen_bitmaps, list(_BITMAP_KEY), "left")
        )
        bits = zeroifnull("bits")

        new_messages = with_bitmaps.filter(bits.bitwiseAND(offset_bitmask()) == 0)
        routed = select_outgoing_messages(
            classify_messages(
                new_messages, self._route, can_hold=self._targets.can_hold
            )
        )
        writer = get_writer_name(self.spark, self._state_dir)
        self._targets.append_step(
            repartition_for_write(routed, self._route), writer, batch_id
        )

        updated_bitmaps = with_bitmaps.groupBy(*_BITMAP_KEY).agg(
            bit_or(bits.bitwiseOR(offset_bitmask())).alias("bits")
        )
        self._seen.upsert(batch_id, updated_bitmaps)
