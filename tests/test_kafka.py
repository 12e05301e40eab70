"""Test the Kafka topic store using a fake connector with the real connector's schema and options.

No broker is required: the bootstrap address is a local directory holding one file per record.
"""

import json
import time
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import (
    TRUNCATED_PAYLOAD,
    append_parquet_file,
    create_table_df,
    record,
    source_rows,
)
from tests.compare import collect_sorted_rows
from topicyard import (
    FolderTopics,
    KafkaTopics,
    Route,
    Router,
    RouterSettings,
    open_topics,
)
from topicyard.sources.tables import SOURCE_MESSAGES


class FakeTopics(KafkaTopics):
    connector = "stand_in"


@pytest.fixture(scope="module", autouse=True)
def stand_in_connector(spark):
    class FileBackedLog:
        def __init__(self, options):
            self.folder = Path(options["kafka.bootstrap.servers"])
            self.options = options

        def records(self):
            assert self.options["startingOffsets"] == "earliest"
            entries = [
                json.loads(path.read_text())
                for path in sorted(self.folder.glob("*.json"))
            ]
            now = datetime.now(timezone.utc)
            return [
                (None, bytes.fromhex(entry["value"]), entry["topic"], 0, offset, now, 0)
                for offset, entry in enumerate(entries)
                if entry["topic"] in self.options["subscribe"].split(",")
            ]

        def write(self, rows):
            for row in rows:
                headers = {header.key: header.value.decode() for header in row.headers}
                entry = {
                    "topic": row.topic,
                    "value": row.value.hex(),
                    "headers": headers,
                }
                entry |= {"key": row.key} if "key" in row.asDict() else {}
                staging_path = self.folder / str(time.time_ns())
                staging_path.write_text(json.dumps(entry))
                staging_path.rename(staging_path.with_suffix(".json"))
            return WriterCommitMessage()

    class FakeReader(FileBackedLog, DataSourceReader):
        def read(self, partition):
            return iter(self.records())

    class FakeStreamReader(FileBackedLog, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            batch = self.records()[start["next"] :][
                : int(self.options["maxOffsetsPerTrigger"])
            ]
            return iter(batch), {"next": start["next"] + len(batch)}

        def readBetweenOffsets(self, start, end):
            return iter(self.records()[start["next"] : end["next"]])

    class FakeWriter(FileBackedLog, DataSourceWriter):
        pass

    class FakeStreamWriter(FileBackedLog, DataSourceStreamWriter):
        pass

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return (
                "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                "timestamp TIMESTAMP, timestampType INT"
            )

        def reader(self, schema):
            return FakeReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeWriter(self.options)

        def streamWriter(self, schema, overwrite):
            return FakeStreamWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)


def test_open_topics_selects_store_type_from_address(spark, tmp_path):
    assert isinstance(open_topics(spark, "kafka://broker.invalid:9092"), KafkaTopics)
    assert isinstance(open_topics(spark, str(tmp_path)), FolderTopics)


def test_router_routes_verifies_and_meters_kafka_messages(spark, tmp_path):
    payloads = [record(1, 1, "a") + b"\xff", record(2, 4, "b"), TRUNCATED_PAYLOAD]
    broker = FakeTopics(spark, str(tmp_path), max_in_flight=2)
    broker.append_to(
        "inbound",
        create_table_df(spark, SOURCE_MESSAGES, source_rows(payloads)).coalesce(1),
    )

    settings = RouterSettings(Route(values=["1", "2"]), verify=True, meter=True)
    router = Router(
        broker.stream(["inbound"]), broker, settings, str(tmp_path / "state")
    )
    with router.running("100 milliseconds") as queries:
        for query in queries:
            query.processAllAvailable()

    assert collect_sorted_rows(broker.read(["random1", "random4"]), "payload") == [
        (payloads[0],)
    ]
    assert collect_sorted_rows(router.verifier.board(), "topic", "verified") == [
        ("random1", True)
    ]
    assert collect_sorted_rows(router.meter.readings(), "batch_id", "n_read") == [
        (0, 2),
        (1, 1),
    ]
    assert json.loads(max(tmp_path.glob("*.json")).read_text()) == {
        "topic": "__quarantine",
        "value": TRUNCATED_PAYLOAD.hex(),
        "headers": {"partition_id": "0", "msg_offset": "2", "fault": "truncated"},
    }


def test_ordered_routing_sets_keys_and_quarantines_invalid_topic_names(spark, tmp_path):
    rows = source_rows(
        [record(0, 0, key) for key in ("a", "a", "a b", "a")], partition=3
    )
    append_parquet_file(tmp_path, SOURCE_MESSAGES, rows[::-1])
    source_df = SOURCE_MESSAGES.stream(spark, str(tmp_path))
    broker = FakeTopics(spark, str(tmp_path))
    Router(
        source_df, broker, RouterSettings(Route("data"), ordered=True), f"{tmp_path}/s"
    ).catch_up()
    produced = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("*.json"))
    ]
    routed = [
        (e["key"], e["headers"]["msg_offset"])
        for e in produced
        if e["topic"] == "randoma"
    ]
    assert routed == [("3", "0"), ("3", "1"), ("3", "3")]
    assert [e["headers"]["fault"] for e in produced if e["topic"] != "randoma"] == [
        "bad_topic"
    ]
