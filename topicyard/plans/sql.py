"""DuckDB SQL fragments shared by the reference queries that the plans are tested against.

Payloads are decoded here with regular expressions over their hex encoding, independently of the
Spark implementation.
"""

_VARINT_PATTERN = "^(?:[89A-F].){0,4}[0-7]."

# Hex patterns for UTF-8: a continuation byte, two-byte prefixes, and a complete character.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_3_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION}|ED[89].)"
_UTF8_4_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.)"
_UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|{_UTF8_3_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_4_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"


def decode_utf8_lossy(hex_bytes: str) -> str:
    """Return SQL that decodes hex as UTF-8, replacing each invalid sequence with U+FFFD."""
    token_pattern = f"((?:{_UTF8_CHARACTER})+)|{_UTF8_4_BYTE_PREFIX}(?:{_UTF8_CONTINUATION})?|{_UTF8_3_BYTE_PREFIX}|.."
    return f"""decode(unhex(coalesce(array_to_string(
        [coalesce(nullif(piece, ''), 'EFBFBD')
         FOR piece IN regexp_extract_all({hex_bytes}, '{token_pattern}', 1)], ''), '')))"""


def _decode_zigzag(hex_bytes: str) -> str:
    unsigned = f"""(list_sum(
        [('0x' || substr({hex_bytes}, 2 * i + 1, 2))::BIGINT % 128 * (1::BIGINT << (7 * i))
         FOR i IN range(len({hex_bytes}) // 2)]) % 4294967296)"""
    return f"(if({unsigned} % 2 = 0, 1, -1) * (({unsigned} + 1) // 2))::INT"


def decoded_subquery(table: str) -> str:
    """Return a subquery adding ``fault``, decoded fields and ``trailing_bytes`` to ``table``."""
    return f"""(
    WITH split AS MATERIALIZED (
        SELECT *, hex(payload) AS h,
            regexp_extract(h, '{_VARINT_PATTERN}') AS n1,
            regexp_extract(substr(h, len(n1) + 1), '{_VARINT_PATTERN}') AS n2,
            regexp_extract(substr(h, len(n1 || n2) + 1), '{_VARINT_PATTERN}') AS n3,
            substr(h, len(n1 || n2 || n3) + 1) AS rest
        FROM {table}),
    checked AS MATERIALIZED (
        SELECT *, {_decode_zigzag("n3")}::BIGINT AS data_bytes,
            CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN n3 = '' AND regexp_matches(rest, '^([89A-F].){{5}}') THEN 'long_number'
                WHEN n3 = '' THEN 'truncated'
                WHEN data_bytes < 0 THEN 'negative_length'
                WHEN 2 * data_bytes > len(rest) THEN 'truncated' END AS fault
        FROM split)
    SELECT * EXCLUDE (h, n1, n2, n3, rest, data_bytes),
        if(fault IS NULL, {_decode_zigzag("n1")}, NULL) AS id,
        if(fault IS NULL, {_decode_zigzag("n2")}, NULL) AS random,
        if(fault IS NULL, {decode_utf8_lossy("left(rest, 2 * data_bytes)")}, NULL) AS data,
        if(fault IS NULL, len(rest) // 2 - data_bytes, NULL)::INT AS trailing_bytes
    FROM checked)"""


SOURCE = decoded_subquery("source_messages")
TARGETS = decoded_subquery("target_messages")

RECORDS = f"(SELECT *, 'random' || random AS topic FROM {SOURCE} WHERE fault IS NULL)"

FIELD_KEYS = f"""(
    SELECT partition_id, msg_offset, payload, unnest(['id', 'random', 'data']) AS field_name,
        unnest([id::VARCHAR, random::VARCHAR, data]) AS route_key
    FROM {RECORDS})"""

SIDES = f"""(
    SELECT topic, partition_id, msg_offset, ts, payload, 1 AS sign FROM {RECORDS}
    UNION ALL
    SELECT topic, partition_id, msg_offset, ts, payload, -1 FROM target_messages)"""

IS_LISTED = "topic IN ('random1', 'random2', 'random3')"

BALANCES = f"""(
    SELECT topic, payload, count(*) FILTER (sign = 1) AS n_source,
        count(*) FILTER (sign = -1) AS n_target, n_source - n_target AS balance,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM {SIDES} GROUP BY topic, payload)"""

VERDICTS = f"""(
    SELECT topic, sum(n_source)::BIGINT AS n_source, sum(n_target)::BIGINT AS n_target,
        sum(least(b.n_source, b.n_target))::BIGINT AS matched,
        sum(greatest(balance, 0))::BIGINT AS missing, sum(greatest(-balance, 0))::BIGINT AS surplus,
        bool_and(balance = 0) AS verified, count(*) FILTER (balance % 2 <> 0) AS parity_pending,
        max(last_ts) AS last_ts
    FROM {BALANCES} b GROUP BY topic)"""

PAIRS = f"""(
    WITH copies AS MATERIALIZED (
        SELECT *, row_number() OVER (
            PARTITION BY topic, payload, sign ORDER BY ts, partition_id, msg_offset) AS copy_no
        FROM {SIDES})
    SELECT coalesce(s.topic, t.topic) AS topic, coalesce(s.payload, t.payload) AS payload,
        coalesce(s.copy_no, t.copy_no) AS copy_no,
        s.partition_id AS source_partition, s.msg_offset AS source_offset, s.ts AS source_ts,
        t.partition_id AS target_partition, t.msg_offset AS target_offset, t.ts AS target_ts,
        epoch_us(t.ts) - epoch_us(s.ts) AS delay_us
    FROM (FROM copies WHERE sign = 1) s FULL JOIN (FROM copies WHERE sign = -1) t
        ON s.topic = t.topic AND s.payload = t.payload AND s.copy_no = t.copy_no)"""

ROUTERS = """(
    SELECT consumer_id, route_mode, coalesce(source_topic, 'inbound') AS reads,
        coalesce(topic_prefix, 'random') AS prefix, coalesce(field_name, 'random') AS field,
        list_distinct([e FOR e IN string_split(coalesce(value_set, ''), ',') IF e <> ''])
            AS entries,
        coalesce(lower(verify_flag) = 'true', false) AS verify,
        field IN ('id', 'random', 'data')
            AND (route_mode = 'all' OR route_mode = 'listed' AND len(entries) > 0) AS is_valid
    FROM router_settings)"""

ROUTER_ACCEPTS = """is_valid AND field = field_name AND if(route_mode = 'all',
    regexp_full_match(route_key, '[0-9]+'), list_contains(entries, route_key))"""

VERDICT_FEED = """(
    SELECT 'random' || route_key AS topic, arrival_no, verdict_ms, verified,
        epoch_ms(verdict_ms) AT TIME ZONE 'UTC' AS verdict_ts
    FROM verdict_log)"""

SESSION_WRITES = """(
    SELECT *, sum(opens) OVER (PARTITION BY job ORDER BY write_ts) AS session
    FROM (
        SELECT job, read_ts, write_ts, octet_length(payload) AS size, coalesce(
            epoch_us(write_ts) - epoch_us(lag(write_ts) OVER (PARTITION BY job ORDER BY write_ts))
                > 30000000, true)::INT AS opens
        FROM delivery_log WHERE write_ts IS NOT NULL))"""

SESSIONS = f"""(
    SELECT job, min(write_ts) AS first_write, min(read_ts) AS started_at, max(write_ts) AS ended_at,
        count(*) AS n_written, sum(size)::BIGINT AS total_bytes
    FROM {SESSION_WRITES} GROUP BY job, session)"""


def utc_date(ts: str) -> str:
    return f"({ts} AT TIME ZONE 'UTC')::DATE"


def utc_floor(unit: str, ts: str) -> str:
    return f"(date_trunc('{unit}', {ts} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def per_second(amount: str, start: str, end: str) -> str:
    return f"if({end} > {start}, {amount} * 1e6 / (epoch_us({end}) - epoch_us({start})), NULL)"


def bytes_where(condition: str = "true") -> str:
    return f"coalesce(sum(octet_length(payload)) FILTER ({condition}), 0)::BIGINT"
