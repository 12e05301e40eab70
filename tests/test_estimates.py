"""Validate plans that have no reference SQL against exact counts or holdout rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import avg, expr

from tests.builders import at, create_table_df, target_rows
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from topicyard.jobs.metering import train_unwritten_risk
from topicyard.operators import summaries
from topicyard.operators.models import write_costs
from topicyard.plans import estimates, sql
from topicyard.sources.tables import DELIVERY_LOG, TARGET_MESSAGES

HOLDOUT_CONDITION = "msg_offset % 5 = 0"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir):
    return str(samples / "sf0.01") if request.param == "sample" else awkward_dir


def exact(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def test_fingerprint_reconciliation_matches_full_audit(spark, data_dir):
    reconciled_df = estimates.fingerprint_reconcile(spark, data_dir)
    expected = run_sql(
        f"SELECT topic, n_source, n_target, verified FROM {sql.VERDICTS}", data_dir
    )
    assert_results_equal(reconciled_df.drop("source_print", "target_print"), expected)
    fingerprint_pairs = collect_sorted_rows(
        reconciled_df, "source_print", "target_print"
    )
    assert all(
        0 < len(fingerprint) <= 128
        for pair in fingerprint_pairs
        for fingerprint in pair
    )


def test_fingerprint_ignores_order_but_detects_even_count_differences(spark):
    payloads_by_topic = {
        "plain": [b"a", b"a", b"b", None],
        "shuffled": [None, b"a", b"b", b"a"],
        "pair swapped": [b"c", b"c", b"b", None],
        "empty for null": [b"a", b"a", b"b", b""],
    }
    rows = [
        row
        for topic, payloads in payloads_by_topic.items()
        for row in target_rows(topic, payloads)
    ]
    fingerprints_df = summaries.fingerprints(
        create_table_df(spark, TARGET_MESSAGES, rows)
    )
    fingerprint_by_topic = dict(collect_sorted_rows(fingerprints_df, "topic", "print"))
    assert fingerprint_by_topic["plain"] == fingerprint_by_topic["shuffled"]
    assert len(set(fingerprint_by_topic.values())) == 3


def test_lost_message_screening_has_no_false_positives_and_high_recall(
    strained, data_dir
):
    reported_missing = set(
        collect_sorted_rows(estimates.screen_lost_messages(strained, data_dir))
    )
    expected_missing = exact(
        f"SELECT topic, hex(payload), n_source FROM {sql.BALANCES} WHERE n_target = 0",
        data_dir,
    )
    assert reported_missing <= set(expected_missing)
    assert len(reported_missing) >= len(expected_missing) - 1 > 0


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    def make_messages(start, end):
        return spark.range(start, end).selectExpr(
            "'t' AS topic", "binary(string(id)) AS payload"
        )

    bloom_filter_df = summaries.build_bloom_filter(make_messages(0, 100_000))
    assert bloom_filter_df.count() <= 100_000 / 8
    assert summaries.find_definitely_missing(
        make_messages(0, 100_000), bloom_filter_df
    ).isEmpty()
    assert (
        summaries.find_definitely_missing(
            make_messages(100_000, 200_000), bloom_filter_df
        ).count()
        > 99_970
    )
    assert (
        summaries.find_definitely_missing(
            make_messages(0, 5), bloom_filter_df.limit(0)
        ).count()
        == 5
    )


def test_sampled_audit_covers_all_occurrences_of_each_sampled_payload(spark, data_dir):
    sampled_rows = collect_sorted_rows(estimates.sampled_audit(spark, data_dir))
    all_rows = exact(
        f"SELECT topic, hex(payload), n_source, n_target, balance FROM {sql.BALANCES}",
        data_dir,
    )
    sampled_payloads = {row[1] for row in sampled_rows}
    population_size = len({row[1] for row in all_rows})
    assert set(sampled_rows) == {row for row in all_rows if row[1] in sampled_payloads}
    assert (
        abs(len(sampled_payloads) - population_size / 10) <= 1.5 * population_size**0.5
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = exact(
        f"""SELECT topic, coalesce(msg_date::VARCHAR, 'all'), count(*), count(DISTINCT payload)
        FROM (SELECT *, {sql.utc_date("ts")} AS msg_date FROM target_messages)
        GROUP BY topic, ROLLUP (msg_date)""",
        data_dir,
    )
    estimated = collect_sorted_rows(estimates.approx_distinct_payloads(spark, data_dir))
    for row, expected_row in zip(estimated, sorted(expected), strict=True):
        assert row[:3] == expected_row[:3]
        assert row[3] == pytest.approx(expected_row[3], rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_metric = defaultdict(list)
    for job, payload_bytes, write_us in exact(
        """SELECT job, octet_length(payload), epoch_us(write_ts) - epoch_us(read_ts)
        FROM delivery_log WHERE write_ts IS NOT NULL""",
        data_dir,
    ):
        values_by_metric[job, "payload_bytes"].append(payload_bytes)
        values_by_metric[job, "write_us"].append(write_us)
    estimated = collect_sorted_rows(estimates.approx_meter_quantiles(spark, data_dir))
    for job, metric, n, max_value, *quantile_estimates in estimated:
        observed = values_by_metric.pop((job, metric))
        assert (n, max_value) == (len(observed), max(observed))
        for quantile, estimate in zip((0.5, 0.95, 0.99), quantile_estimates):
            assert estimate in observed
            assert sum(value <= estimate for value in observed) >= (quantile - 0.01) * n
            assert sum(value < estimate for value in observed) <= (quantile + 0.01) * n
    assert not values_by_metric


def test_frequent_payloads_are_exact_at_the_threshold(spark):
    payload_expr = "CASE WHEN id < 10 THEN '' WHEN id < 19 THEN 'a' WHEN id < 1000 THEN string(id) END"
    messages_df = spark.range(1500).selectExpr(f"binary({payload_expr}) AS payload")
    frequent_df = summaries.frequent_payloads(messages_df, 0.01)
    assert collect_sorted_rows(frequent_df, "payload", "n_copies", "n_total") == [
        (b"", 10, 1000)
    ]


def test_rounding_error_across_partitions_does_not_produce_spurious_slope(spark):
    log_df = spark.range(30_000, numPartitions=7).selectExpr(
        "abs(hash(id)) % 200 AS job",
        "binary(repeat('x', if(job < 100, job + 1, id % 9))) AS payload",
        "timestamp_micros(0) AS read_ts",
        "timestamp_micros(if(job < 100, id, job)) AS write_ts",
    )
    costs_df = write_costs(log_df)
    assert costs_df.filter("job < 100 AND us_per_byte IS NOT NULL").isEmpty()
    assert costs_df.filter("r_squared IS NOT NULL").isEmpty()


def make_lossy_log():
    """Build log rows for jobs with zero, low and high write loss, biased toward large payloads."""
    rng, rows = random.Random(3), []
    for offset in range(6000):
        job = rng.choice(["sound", "shaky", "bad"])
        size = rng.choice([0, 20, 30, 4000])
        loss_probability = {"sound": 0, "shaky": 0.05, "bad": 0.2}[job] * (
            4 if size > 1000 else 1
        )
        write_ts = None if rng.random() < loss_probability else at(1)
        rows.append(
            (job, rng.choice(["w", None]), 0, offset, bytes(size), at(0), write_ts)
        )
    return rows + [("unseen", "new", 0, 6000, bytes(10**5), at(0), None)]


def train(log_df, model_dir):
    return train_unwritten_risk(log_df, expr(HOLDOUT_CONDITION), str(model_dir))


def compute_pairwise_auc(scored_rows):
    positives, negatives = (
        [risk for label, risk in scored_rows if label == target]
        for target in (True, False)
    )
    return (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )


def test_risk_model_outperforms_baseline_on_holdout(spark, tmp_path):
    log_df = create_table_df(spark, DELIVERY_LOG, make_lossy_log())
    scored_rows = collect_sorted_rows(train(log_df, tmp_path), "unwritten", "risk")
    metrics = {
        row.scorer: row for row in spark.read.parquet(f"{tmp_path}/quality").collect()
    }
    assert len(scored_rows) == 1201 and all(0 <= risk <= 1 for _, risk in scored_rows)
    assert metrics["model"].auc == pytest.approx(compute_pairwise_auc(scored_rows))
    assert metrics["model"].auc > metrics["baseline"].auc + 0.03
    assert metrics["model"].mean_score == pytest.approx(0.25 * 1.75 / 3, abs=0.02)


def test_holdout_labels_do_not_leak_into_model(spark, tmp_path):
    log_df = create_table_df(spark, DELIVERY_LOG, make_lossy_log())
    masked_df = log_df.withColumn(
        "write_ts", expr(f"if({HOLDOUT_CONDITION}, NULL, write_ts)")
    )
    original_scores = collect_sorted_rows(
        train(log_df, tmp_path / "first"), "msg_offset", "risk"
    )
    masked_scores = collect_sorted_rows(
        train(masked_df, tmp_path / "second"), "msg_offset", "risk"
    )
    assert dict(original_scores) == pytest.approx(dict(masked_scores))


def test_risk_plan_scores_all_holdout_rows_with_mean_near_base_rate(spark, data_dir):
    scored_df = estimates.unwritten_risk_model(spark, data_dir)
    holdout_query = f"""SELECT job, partition_id, msg_offset, read_ts, write_ts IS NULL AS unwritten
        FROM delivery_log WHERE {HOLDOUT_CONDITION}"""
    assert_results_equal(scored_df.drop("risk"), run_sql(holdout_query, data_dir))
    [(base_rate,)] = exact(
        f"SELECT avg((write_ts IS NULL)::INT) FROM delivery_log WHERE NOT {HOLDOUT_CONDITION}",
        data_dir,
    )
    assert scored_df.agg(avg("risk")).first()[0] == pytest.approx(base_rate, abs=0.03)
