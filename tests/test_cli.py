import json

import pytest

from tests.builders import (
    append_parquet_file,
    create_table_df,
    log_rows,
    record,
    source_rows,
)
from tests.compare import collect_sorted_rows
from topicyard import FolderTopics, cli
from topicyard.sources.tables import DELIVERY_LOG, SOURCE_MESSAGES


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture
def publish(spark, tmp_path):
    """Provide a function that publishes source payloads and returns source/target CLI options."""

    def publish_to_source(*payloads):
        source = FolderTopics(spark, f"{tmp_path}/in")
        source.append_to(
            "inbound", create_table_df(spark, SOURCE_MESSAGES, source_rows(payloads))
        )
        return f"--source {tmp_path}/in --targets {tmp_path}/out"

    return publish_to_source


def test_route_and_verify_with_custom_schema(run, publish, tmp_path, capsys):
    fields = [{"name": "region", "type": "string"}, {"name": "amount", "type": "int"}]
    (tmp_path / "sale.avsc").write_text(
        json.dumps({"type": "record", "fields": fields})
    )
    store_options = publish(record("north", 5), record("south", 7))
    options = (
        f"{store_options} --schema {tmp_path}/sale.avsc --field region --prefix sales_"
    )

    run(f"route {options} --values north --state-dir {tmp_path}/state --tasks 2")
    run(f"verify {options} --values north --report-dir {tmp_path}/report")
    assert (
        capsys.readouterr().out
        == "Topic sales_north is VERIFIED at 2025-03-08 00:00:00.000\n"
    )
    with pytest.raises(SystemExit, match="1"):
        run(f"verify {options} --report-dir {tmp_path}/report")
    assert "Topic sales_south is NOT VERIFIED" in capsys.readouterr().out


def test_route_all_numeric_keys_with_max_in_flight(spark, run, publish, tmp_path):
    store_options = publish(record(1, 1, ""), record(2, 8, ""), record(3, -8, ""))
    (tmp_path / "relay.conf").write_text("--all\n--values=1\n--max-in-flight=2\n")
    run(f"route {store_options} @{tmp_path}/relay.conf --state-dir {tmp_path}/state")
    targets = FolderTopics(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(targets.read(), "topic") == [("random1",), ("random8",)]
    assert targets.stored().select("stored_at").distinct().count() == 2


def test_route_and_status_print_verdicts_and_fail_on_unverified_topic(
    spark, run, publish, tmp_path, capsys
):
    state_option = f"--state-dir {tmp_path}/state"
    route_command = f"route {publish(record(1, 1, ''))} --values 1 --each-verdict --meter --ordered {state_option}"
    run(route_command)
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[-1] for line in output_lines[:2]] == [
        "bytes/second",
        "records/second",
    ]
    assert output_lines[2].startswith("Topic random1 is VERIFIED")
    run(f"status {state_option}")
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(output_lines)

    unexpected_df = create_table_df(spark, SOURCE_MESSAGES, source_rows([b""]))
    FolderTopics(spark, f"{tmp_path}/out").append_to("random1", unexpected_df)
    for command in (route_command, f"status {state_option}"):
        with pytest.raises(SystemExit, match="1"):
            run(command)
        assert "Topic random1 is NOT VERIFIED" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="holds nothing"):
        run(f"status {state_option} --consumer-id unknown")


def test_redrive_quarantined_messages(spark, run, publish, tmp_path):
    run(f"route {publish(record(1, -8, ''))} --all --state-dir {tmp_path}/state")
    run(f"redrive --quarantine {tmp_path}/out --targets {tmp_path}/out")
    assert collect_sorted_rows(
        FolderTopics(spark, f"{tmp_path}/out").stored(), "topic"
    ) == [("random-8",)]


def test_backfill_respects_date_range(spark, run, publish, tmp_path):
    store_options = publish(record(1, 1, ""))
    targets = FolderTopics(spark, f"{tmp_path}/out")
    run(f"backfill {store_options} --first-day 2025-03-09")
    assert targets.read().isEmpty()
    run(f"backfill {store_options} --last-day 2025-03-08")
    assert targets.read().count() == 1


def test_throughput_writes_report(spark, run, tmp_path):
    append_parquet_file(tmp_path, DELIVERY_LOG, log_rows((0, 2, 10)))
    run(
        f"throughput --log {DELIVERY_LOG.path(tmp_path)} --report-dir {tmp_path}/report"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"), "bytes_per_s"
    ) == [(5.0,)]


def test_plan_writes_output(spark, run, awkward_dir, tmp_path):
    run(f"plan verdicts.latest_status {awkward_dir} --output {tmp_path}/board")
    assert spark.read.parquet(f"{tmp_path}/board").count() == 5
