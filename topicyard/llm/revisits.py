"""Resolve "server not modified" revisit records to their original responses.

A crawler stores no payload when a conditional request returns 304. The page is reconstructed from
the latest earlier full response for the same URL, provided that the validators match, with the
header updates that HTTP allows for a 304 (RFC 9111, sections 3.2 and 4.3.4).

The as-of join is a running maximum over responses and revisits together, which avoids a pairwise
join, and hot URLs are split into slices. Payloads are excluded from this step: only the required
ones are joined afterwards, across several tasks if many revisits reference the same one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from topicyard.llm.screening import join_wide_lookup
from topicyard.operators.ordered import running, running_max
from topicyard.workspace import new_run_dir

RESOLVED = "resolved"

# Headers that a 304 must not update: hop-by-hop headers and those describing the stored payload.
_NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Tracking query parameters, which do not affect the content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL. Non-URL values are only trimmed; blanks become null.

    Scheme and host are lower-cased, an empty path becomes ``/`` and query parameters are sorted.
    Percent escapes and dot segments are normalised (RFC 3986, section 6.2.2). Credentials, a
    default or empty port, tracking parameters and the fragment are dropped.
    """
    url = trim(url)
    scheme, host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(
        lower(concat(scheme, host)), r"^(http://.*):80$|^(https://.*):443$|:$", "$1$2"
    )
    path = _normalize_percent_encoding(path)
    query = _normalize_percent_encoding(query)
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(origin, _remove_dot_segments(path))
    return when(scheme != "", concat_ws("?", base_url, query)).when(url != "", url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in ``records``, as read by :mod:`.warc`, to one row.

    Returns its ``record_id``, ``target_uri``, ``canonical_url`` and ``warc_date``; the
    ``response_id`` and ``response_date`` of the latest untruncated 200 response strictly before it;
    and an ``outcome``:

    - ``resolved``: only these rows have the merged ``headers`` and the ``payload``;
    - ``validator_mismatch``: the first comparable validator differs, checking payload digest, ETag
      (weak comparison), then Last-Modified. The page changed in a capture missing from the input;
    - ``unconfirmed``: the revisit has validators, but the response has none of the same type;
    - ``no_earlier_response``: also the outcome if the revisit has no URL or date.

    A revisit without validators is assumed to match. Timestamp ties between responses are broken by
    the greatest id. Duplicate revisits produce duplicate rows; duplicate responses do not.
    """
    captures = _materialize_columnar(_select_captures(records), "captures")
    is_response = col("is_response") == 1
    response = struct("warc_date", "record_id", "payload_hash", "row_id")
    revisits = running(
        captures.drop("payload"),
        ["canonical_url"],
        ["warc_date", "is_response"],
        latest=running_max(when(is_response, response)),
    ).filter(~is_response)
    # Unmatched revisits use their own id as the join key, which matches nothing and avoids skew.
    join_key = coalesce("latest.row_id", "row_id")
    revisits = _materialize_columnar(
        revisits.withColumn("stored_id", join_key), "revisits"
    )

    stored_response = struct("payload_digest", "headers", "payload").alias("stored")
    responses = captures.filter(is_response).select(
        col("row_id").alias("stored_id"), stored_response
    )
    joined = join_wide_lookup(
        revisits, responses, "stored_id", spread_by="row_id", how="left"
    )
    is_resolved = col("outcome") == RESOLVED
    return joined.withColumn("outcome", _resolution_outcome()).select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        col("latest.record_id").alias("response_id"),
        col("latest.warc_date").alias("response_date"),
        "outcome",
        when(is_resolved, merge_headers(col("stored.headers"), col("headers"))).alias(
            "headers"
        ),
        when(is_resolved, col("stored.payload")).alias("payload"),
    )


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the permitted 304 updates."""
    connection = lower(
        array_join(_get_header_values(revisit_headers, "connection"), ",")
    )
    excluded_names = concat(
        lit(list(_NON_UPDATABLE_HEADERS)), split(connection, r"\s*,\s*")
    )
    updates = F.filter(
        revisit_headers,
        lambda header: ~array_contains(excluded_names, lower(header["name"])),
    )

    def apply_updates(new_headers: Column) -> Column:
        names = transform(new_headers, lambda header: lower(header["name"]))
        unchanged_headers = F.filter(
            stored_headers, lambda header: ~array_contains(names, lower(header["name"]))
        )
        return concat(unchanged_headers, new_headers)

    # Bind the updates to a lambda argument so they are evaluated once, not once per stored header.
    return transform(array(updates), apply_updates)[0]


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and upper-case the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = upper(substring(part, 1, 3))
        rest = substr(part, lit(4))
        decoded = unhex(substring(part, 2, 2)).cast("string")
        return (
            when(escape.rlike(_UNRESERVED_ESCAPE_PATTERN), concat(decoded, rest))
            .when(part.rlike("^%[0-9A-Fa-f]{2}"), concat(escape, rest))
            .otherwise(part)
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments, stopping at the root. An empty path becomes ``/``."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    padded_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    return aggregate(split(substr(padded_path, lit(2)), "/"), lit(""), resolve_segment)


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and revisits, adding a ``row_id`` that is stable once materialized."""
    warc_type = col("warc_type")
    status = col("status")
    is_not_modified = coalesce(
        col("profile").endswith("/server-not-modified"), status == 304
    )
    is_response = (
        (warc_type == "response")
        & (status == 200)
        & ~col("truncated").eqNullSafe(True)
        & (trim("target_uri") != "")
        & col("warc_date").isNotNull()
        & col("payload").isNotNull()
    )
    return records.filter(
        is_response | ((warc_type == "revisit") & is_not_modified)
    ).select(
        monotonically_increasing_id().alias("row_id"),
        (warc_type == "response").cast("int").alias("is_response"),
        canonical_url("target_uri").alias("canonical_url"),
        coalesce("headers", array()).alias("headers"),
        xxhash64("payload").alias("payload_hash"),
        *("record_id", "target_uri", "warc_date", "payload_digest", "payload"),
    )


def _materialize_columnar(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory so later steps can prune columns."""
    path = new_run_dir(df.sparkSession, label)
    df.write.option("parquet.block.size", 16 << 20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _validators(prefix: str) -> list[Column]:
    """Return a capture's payload digest, ETag and Last-Modified date, most reliable first."""
    headers = col(f"{prefix}headers")
    etag, last_modified = (
        get(_get_header_values(headers, name), 0) for name in ("etag", "last-modified")
    )
    return [
        lower(f"{prefix}payload_digest"),
        regexp_replace(etag, "^W/", ""),
        last_modified,
    ]


def _resolution_outcome() -> Column:
    revisit_validators = _validators("")
    stored_validators = _validators("stored.")
    digests_match, *header_matches = (
        a == b for a, b in zip(revisit_validators, stored_validators)
    )
    same_algorithm = substring_index(revisit_validators[0], ":", 1) == substring_index(
        stored_validators[0], ":", 1
    )
    validators_match = coalesce(when(same_algorithm, digests_match), *header_matches)
    return (
        when(col("latest").isNull(), "no_earlier_response")
        .when(validators_match | coalesce(*revisit_validators).isNull(), RESOLVED)
        .when(~validators_match, "validator_mismatch")
        .otherwise("unconfirmed")
    )
