"""Column expressions for routing keys and the topic names derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, octet_length, regexp_count

# Characters Spark percent-encodes in partition directory names. Each takes three bytes, e.g. `%2F`.
_PATH_ESCAPE_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
_MAX_NAME_BYTES = 255


def field_text(field: str, record_col: str = "record") -> Column:
    """Cast a decoded record field to string. Integers are formatted as plain decimals."""
    return col(record_col).getField(field).cast("string")


def is_digits(key: Column) -> Column:
    """Check whether the entire key consists of one or more ASCII digits."""
    return key.rlike(r"\A[0-9]+\z")


def topic_name(prefix: Column | str, key: Column) -> Column:
    """Build a topic name by concatenating ``prefix`` (a literal or a column) and ``key``."""
    return concat(lit(prefix), key)


def is_valid_partition_value(topic: Column) -> Column:
    """Check whether the name round-trips through a ``topic=<name>`` partition directory."""
    escaped_size = octet_length(topic) + 2 * regexp_count(
        topic, lit(_PATH_ESCAPE_PATTERN)
    )
    is_invalid = topic.contains("\0") | (topic == "__HIVE_DEFAULT_PARTITION__")
    return (escaped_size <= _MAX_NAME_BYTES - len("topic=")) & ~is_invalid
