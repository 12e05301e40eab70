"""Diagnose a failed audit by classifying and locating source/target mismatches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from topicyard.functions.counts import sum_or_zero, totals
from topicyard.functions.keys import topic_name
from topicyard.functions.payloads import payload_key
from topicyard.functions.times import floor_to_multiple
from topicyard.operators.decode import (
    MESSAGE_RECORD,
    RecordSchema,
    decodable_records,
    with_route_key,
)
from topicyard.operators.reconcile import compute_balances
from topicyard.operators.routing import Route

RANGE_WIDTHS = (16_777_216, 262_144, 4_096, 64)


def classify_faults(tagged_messages: DataFrame) -> DataFrame:
    """Count mismatched payloads, and their missing or extra copies, by topic and ``fault``.

    Missing copies are ``sent_elsewhere`` if another topic contains the payload, otherwise ``lost``.
    Extra copies are ``duplicated`` if the payload is expected in this topic, ``misrouted_in`` if it
    is expected in another, otherwise ``foreign``. Each window partition has one row per topic that
    expects or contains the payload, not one per copy.
    """
    payload_window = Window.partitionBy("payload_key")
    balances = compute_balances(tagged_messages, "topic", payload_key()).withColumns(
        {
            "held_elsewhere": F.sum("n_target").over(payload_window) > col("n_target"),
            "due_anywhere": F.sum("n_source").over(payload_window) > 0,
        }
    )
    has_missing_copies = col("balance") > 0
    fault = (
        when(has_missing_copies & col("held_elsewhere"), "sent_elsewhere")
        .when(has_missing_copies, "lost")
        .when(col("n_source") > 0, "duplicated")
        .when(col("due_anywhere"), "misrouted_in")
        .otherwise("foreign")
    )
    return (
        balances.filter(col("balance") != 0)
        .groupBy("topic", fault.alias("fault"))
        .agg(
            count("*").alias("n_payloads"),
            sum_or_zero(F.abs("balance")).alias("n_copies"),
        )
    )


def misroute_matrix(targets: DataFrame, route: Route) -> DataFrame:
    """Count misrouted messages by actual (``found_topic``) and expected (``due_topic``) topic.

    Only the targets are read. ``share`` is the fraction of all messages in the actual topic.
    Payloads that fail to decode get the expected topic ``undecodable``.
    """
    actual_topic = col("topic").alias("found_topic")
    expected_topic = coalesce(
        topic_name(route.prefix, col("route_key")), lit("undecodable")
    )
    misrouted = (
        with_route_key(targets, route.field, route.schema)
        .filter(col("topic") != expected_topic)
        .groupBy(actual_topic, expected_topic.alias("due_topic"))
        .agg(
            count("*").alias("n_messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return misrouted.join(targets.groupBy(actual_topic).count(), "found_topic").select(
        "found_topic",
        "due_topic",
        "n_messages",
        (col("n_messages") / col("count")).alias("share"),
        "first_ts",
        "last_ts",
    )


def altered_records(
    tagged_messages: DataFrame,
    id_field: str = "id",
    schema: RecordSchema = MESSAGE_RECORD,
) -> DataFrame:
    """Find record ids that have both a source-only and a target-only payload in the same topic.

    ``source_hex`` and ``target_hex`` are the minimum such payload on each side. ``same_fields`` is
    true if both decode to the same values, meaning the record was re-encoded rather than changed.
    """
    is_source_only = col("n_target") == 0
    is_target_only = col("n_source") == 0
    unmatched = compute_balances(tagged_messages, "topic", "payload").filter(
        is_source_only | is_target_only
    )
    example = struct(F.hex("payload").alias("hex"), "record")
    return (
        decodable_records(unmatched, schema)
        .groupBy("topic", col("record")[id_field].alias(id_field))
        .agg(
            count_if(is_source_only).alias("n_vanished"),
            count_if(is_target_only).alias("n_new"),
            F.min(when(is_source_only, example)).alias("sent"),
            F.min(when(is_target_only, example)).alias("arrived"),
        )
        .filter((col("n_vanished") > 0) & (col("n_new") > 0))
        .select(
            "topic",
            id_field,
            "n_vanished",
            "n_new",
            col("sent.hex").alias("source_hex"),
            col("arrived.hex").alias("target_hex"),
            (col("sent.record") == col("arrived.record")).alias("same_fields"),
        )
    )


def mismatch_ranges(
    tagged_messages: DataFrame,
    widths: Sequence[int] = RANGE_WIDTHS,
    id_field: str = "id",
    schema: RecordSchema = MESSAGE_RECORD,
) -> DataFrame:
    """Return the record id ranges that contain a payload count mismatch, per topic and width.

    Payloads are reconciled once and rolled up to each width, so drilling down needs no extra scan.
    """
    record_id = col("record")[id_field].cast("bigint").alias("record_id")
    records = decodable_records(tagged_messages, schema, [id_field])
    return (
        compute_balances(records, "topic", record_id, payload_key())
        .withColumn("range_width", explode(lit(list(widths)).cast("array<bigint>")))
        .withColumn(
            "range_start", floor_to_multiple(col("record_id"), col("range_width"))
        )
        .groupBy("topic", "range_width", "range_start")
        .agg(
            *totals("n_source", "n_target"),
            bool_or(col("balance") != 0).alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )
