"""Column expressions for the size, display format and join key of raw message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    when,
)

_DIGEST_LENGTH = 64
_NULL_PAYLOAD_KEY = b"-" * _DIGEST_LENGTH


def payload_size(payload: Column | str = "payload") -> Column:
    """Return the payload size in bytes, excluding transport overhead, or 0 for a null payload."""
    return coalesce(octet_length(payload), lit(0)).cast("bigint")


def payload_hex(payload: Column | str = "payload") -> Column:
    """Encode the payload as uppercase hex, aliased as ``payload_hex``."""
    return F.hex(payload).alias("payload_hex")


def payload_text(payload: Column) -> Column:
    """Decode the payload as UTF-8, replacing each invalid sequence with U+FFFD.

    For display only: different payloads can decode to the same text.
    """
    return make_valid_utf8(payload.cast("string"))


def payload_key(payload: str = "payload") -> Column:
    """Build a non-null key of at most 64 bytes that replaces the payload in shuffles and joins.

    Payloads under 64 bytes are used as is, and the rest are replaced by their SHA-256 hex digest.
    Null payloads map to a 64-byte sentinel. Digests are longer than any unhashed payload and the
    sentinel is not valid hex, so the three kinds of key cannot collide.
    """
    size = octet_length(payload)
    return (
        when(size < _DIGEST_LENGTH, col(payload))
        .when(size >= _DIGEST_LENGTH, sha2(payload, 256).cast("binary"))
        .otherwise(lit(_NULL_PAYLOAD_KEY))
        .alias("payload_key")
    )


def is_unhashed_key(key: Column) -> Column:
    """Check whether a :func:`payload_key` is the raw payload."""
    return octet_length(key) < _DIGEST_LENGTH
