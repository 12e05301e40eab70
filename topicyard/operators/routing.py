"""Route messages to topics based on their content. Payloads are never re-encoded."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from topicyard.functions.keys import is_valid_partition_value, is_digits, topic_name
from topicyard.operators.decode import (
    MESSAGE_RECORD,
    RecordSchema,
    fail_on,
    with_route_key,
)
from topicyard.operators.ordered import add_row_numbers

DEFAULT_SOURCE_TOPIC = "inbound"
QUARANTINE_TOPIC = "__quarantine"
BAD_KEY = "bad_key"
BAD_TOPIC = "bad_topic"
# Fault codes for messages that decode successfully but fail route key validation.
KEY_FAULTS = (BAD_KEY, BAD_TOPIC)

_WRITE_SALT_BUCKETS = 4


@dataclass(frozen=True)
class Route:
    """A rule that routes each message to the topic named ``prefix`` plus its ``field`` value.

    ``values`` is an optional allowlist: other keys are dropped, and empty or duplicate entries are
    ignored. With ``digits_only``, a non-digit key is a fault, like a malformed payload.
    """

    field: str = "random"
    prefix: str = "random"
    values: Sequence[str] | None = None
    digits_only: bool = False
    schema: RecordSchema = MESSAGE_RECORD

    def __post_init__(self) -> None:
        self.schema.require(self.field)
        if self.values is None:
            return
        if isinstance(self.values, str) or not all(
            isinstance(v, str) for v in self.values
        ):
            raise TypeError("values must be a list of strings")
        object.__setattr__(
            self, "values", tuple(dict.fromkeys(filter(None, self.values)))
        )
        if not self.values:
            raise ValueError("the value list is empty; pass None to route every key")

    @property
    def topics(self) -> list[str] | None:
        """The allowlisted topics, or ``None`` if any topic may be written."""
        return (
            None
            if self.values is None
            else [self.prefix + value for value in self.values]
        )


def classify_messages(
    messages: DataFrame,
    route: Route,
    *,
    strict: bool = False,
    can_hold: Callable[[Column], Column] = is_valid_partition_value,
) -> DataFrame:
    """Add ``route_key``, ``fault`` and ``topic`` to every message, without a shuffle.

    Routable messages get a ``topic``, invalid ones get a ``fault``, and those outside the allowlist
    get neither. A string key whose topic name fails ``can_hold`` gets the fault ``bad_topic``. With
    ``strict``, an invalid message fails the job.
    """
    key = col("route_key")
    topic = topic_name(route.prefix, key)
    is_allowed = lit(True) if route.values is None else key.isin(*route.values)
    is_int = (route.field, "int") in route.schema.fields
    is_bad_key = lit(False)
    if route.digits_only:
        # An int key is only invalid if negative, and a sign check is much cheaper than a regex.
        is_bad_key = key.startswith("-") if is_int else ~is_digits(key)
    if QUARANTINE_TOPIC.startswith(route.prefix):
        is_bad_key |= topic.isin("", QUARANTINE_TOPIC)
    key_fault = when(is_bad_key, BAD_KEY)
    if not is_int:
        key_fault = key_fault.when(is_allowed & ~can_hold(topic), BAD_TOPIC)

    keyed = with_route_key(messages, route.field, route.schema)
    validated = keyed.withColumn("fault", coalesce("fault", key_fault))
    if strict:
        validated = fail_on(validated, col("fault"))
    return validated.withColumn("topic", when(isnull("fault") & is_allowed, topic))


def route_messages(
    messages: DataFrame, route: Route, *, strict: bool = False
) -> DataFrame:
    """Return the messages that ``route`` forwards, with ``route_key`` and ``topic`` added."""
    return (
        classify_messages(messages, route, strict=strict)
        .filter(isnotnull("topic"))
        .drop("fault")
    )


def select_outgoing_messages(classified: DataFrame) -> DataFrame:
    """Return routed messages, plus invalid messages assigned to the quarantine topic.

    Writing both to one sink needs only one pass over the source and one commit.
    """
    topic = when(isnotnull("fault"), QUARANTINE_TOPIC).otherwise(col("topic"))
    return classified.withColumn("topic", topic).filter(isnotnull("topic"))


def replicate_messages(messages: DataFrame, n_branches: int) -> DataFrame:
    """Copy every message to each ``branch``, labelled ``"0"``, ``"1"`` and so on."""
    if n_branches < 1:
        raise ValueError("the number of branches must be at least 1")
    labels = sequence(lit(0), lit(n_branches - 1)).cast("array<string>")
    return messages.withColumn("branch", explode(labels))


def assign_round_robin_slots(messages: DataFrame, n_slots: int) -> DataFrame:
    """Assign a zero-based ``slot`` round-robin, so slots are balanced regardless of content.

    Each task assigns its own rows, starting one slot after the previous task. There is no shuffle,
    so a small slot count does not reduce parallelism.
    """
    if n_slots < 1:
        raise ValueError("the number of slots must be at least 1")
    row_in_partition = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    round_robin_index = row_in_partition + spark_partition_id()
    return messages.withColumn(
        "slot", pmod(round_robin_index, lit(n_slots)).cast("int")
    )


def rebalance(messages: DataFrame, n_partitions: int) -> DataFrame:
    """Evenly repartition an under-partitioned or skewed table or stream into ``n_partitions``."""
    if n_partitions < 1:
        raise ValueError("the number of tasks must be at least 1")
    return messages.repartition(n_partitions)


def gather(messages: DataFrame, *keys: str) -> DataFrame:
    """Cluster rows by ``keys`` before a partitioned write to avoid many small files.

    Adaptive query execution splits a hot key across writers based on its compressed size. That
    underestimates keys with many identical payloads, so the keys are also lightly salted.
    """
    salted = messages.withColumn("_salt", spark_partition_id() % _WRITE_SALT_BUCKETS)
    return salted.hint("rebalance", *keys, "_salt").drop("_salt")


def repartition_for_write(routed: DataFrame, route: Route) -> DataFrame:
    """Cluster rows by topic, skipping the shuffle if an allowlist keeps the topic count small."""
    return routed if route.topics else gather(routed, "topic")


def add_key_sequence_numbers(keyed: DataFrame) -> DataFrame:
    """Add ``seq_no``, the zero-based row number within each ``route_key`` in source order."""
    numbered = add_row_numbers(
        keyed, ["route_key"], ["partition_id", "msg_offset"], "seq_no"
    )
    return numbered.withColumn("seq_no", col("seq_no") - 1)
