"""Tests for model quality on held-out data and for the absence of target leakage."""

import itertools
import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from fleetledger import FleetTables, read_result
from fleetledger.functions.messages import signature
from fleetledger.models import (
    message_templates,
    run_duration,
    run_failure,
    server_anomalies,
)
from fleetledger.plans import learning, sql
from fleetledger.plans.defaults import TRAINING_CUTOFF
from tests.builders import (
    NOW,
    failure_row,
    make_df,
    header_row,
    history_row,
    values,
    write_tables,
)
from tests.comparing import connect_duckdb


def query_training_statistic(data_dir, aggregate, condition):
    query = (
        f"SELECT {aggregate} FROM {sql.expand_placeholders('{{runs}}')} "
        f"WHERE {condition} AND greatest(start_time, end_time) < ?"
    )
    with connect_duckdb(data_dir) as connection:
        return connection.execute(query, [TRAINING_CUTOFF]).fetchone()[0]


def read_metrics(spark, output_dir):
    return read_result(spark, str(output_dir), "metrics").first()


def test_failure_model_beats_failure_rate_baseline(spark, medium_fleet, tmp_path):
    runs = learning.predict_run_failure(
        spark, medium_fleet, output_dir=str(tmp_path)
    ).collect()
    failure_rate = query_training_statistic(
        medium_fleet, "avg(1 - run_status)", "run_status IN (0, 1)"
    )
    brier_score = statistics.mean(
        (run.failure_probability - run.failed) ** 2 for run in runs
    )
    baseline = statistics.mean((failure_rate - run.failed) ** 2 for run in runs)
    assert all(0 <= run.failure_probability <= 1 for run in runs)
    assert min(run.start_time for run in runs) >= TRAINING_CUTOFF
    assert brier_score < 0.9 * baseline
    assert read_metrics(spark, tmp_path)[:3] == pytest.approx(
        (len(runs), brier_score, baseline)
    )


def test_duration_model_beats_median_baseline_and_meets_coverage(
    spark, medium_fleet, tmp_path
):
    runs = learning.predict_run_duration(
        spark, medium_fleet, output_dir=str(tmp_path)
    ).collect()
    median = query_training_statistic(
        medium_fleet,
        "median(duration_seconds)",
        "run_status = 1 AND duration_seconds >= 0",
    )

    def log_mae(predict):
        residuals = [
            math.log1p(predict(run)) - math.log1p(run.duration_seconds) for run in runs
        ]
        return statistics.mean(map(abs, residuals))

    coverage = statistics.mean(
        run.duration_seconds <= run.limit_seconds for run in runs
    )
    assert all(0 <= run.expected_seconds <= run.limit_seconds for run in runs)
    assert log_mae(lambda run: run.expected_seconds) < 0.3 * log_mae(lambda run: median)
    assert 0.92 <= coverage <= 0.98
    assert read_metrics(spark, tmp_path).coverage == pytest.approx(coverage)


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    ("model", "change"),
    [
        (run_failure, {"run_status": 0, "run_duration": -30}),
        (run_duration, {"run_duration": 59}),
    ],
)
def test_features_do_not_leak_from_current_or_unfinished_runs(spark, model, change):
    def time_at(offset_seconds):
        return NOW + timedelta(seconds=offset_seconds)

    past_runs = [
        history_row(n, status=1, start=time_at(-100 * n), seconds=n)
        for n in range(1, 6)
    ]
    current_run = history_row(10, status=1, start=NOW, seconds=5)
    unfinished_runs = [
        history_row(11, status=1, start=time_at(-9), seconds=9),
        history_row(12, status=1, start=time_at(-9), seconds=50),
        history_row(13, status=0, start=time_at(1)),
    ]

    def get_features(rows):
        examples_df = model.examples(make_df(spark, "run_history", rows))
        return examples_df.filter("instance_id = 10").first().signals

    expected = get_features([*past_runs, current_run])
    assert get_features(
        [*past_runs, {**current_run, **change}, *unfinished_runs]
    ) == pytest.approx(expected)
    assert get_features([current_run]) != pytest.approx(expected)


def test_models_predict_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, run_history=[history_row(1, status=1), history_row(2, step=1)]
    )
    (failure_prediction,) = learning.predict_run_failure(spark, data_dir).collect()
    (duration_prediction,) = learning.predict_run_duration(spark, data_dir).collect()
    (error_prediction,) = learning.infer_error_number(spark, data_dir).collect()
    assert 0 <= failure_prediction.failure_probability <= 1
    assert (
        0 <= duration_prediction.expected_seconds <= duration_prediction.limit_seconds
    )
    assert (error_prediction.predicted_message_id, error_prediction.confidence) == (
        None,
        0,
    )


def test_error_number_model_is_accurate_on_held_out_steps(
    spark, medium_fleet, tmp_path
):
    steps = learning.infer_error_number(
        spark, medium_fleet, output_dir=str(tmp_path)
    ).collect()
    matches = [
        s.predicted_message_id == s.sql_message_id for s in steps if s.sql_message_id
    ]
    assert all(
        step.predicted_message_id > 0 and 0 <= step.confidence <= 1 for step in steps
    )
    assert statistics.mean(matches) > 0.9
    assert read_metrics(spark, tmp_path).accuracy == pytest.approx(
        statistics.mean(matches)
    )


def test_error_number_model_handles_retraining_and_messages_without_words(
    spark, tmp_path
):
    before_cutoff = TRAINING_CUTOFF - timedelta(days=1)
    rows = [
        history_row(1, step=1, start=before_cutoff, message="404"),
        history_row(2, step=1, message="?"),
    ]
    data_dir = write_tables(tmp_path, run_history=rows)
    model_paths = set()
    for _ in range(2):
        (step,) = learning.infer_error_number(
            spark, data_dir, output_dir=data_dir
        ).collect()
        assert step.predicted_message_id == rows[0]["sql_message_id"]
        model_paths.add(read_metrics(spark, tmp_path).model_path)
    assert len(model_paths) == 2


def test_clusters_match_error_numbers_and_do_not_split_signatures(
    spark, medium_fleet, tmp_path
):
    clustered_df = learning.cluster_failure_messages(
        spark, medium_fleet, output_dir=str(tmp_path)
    )
    signatures_df = FleetTables(spark, medium_fleet).failures.select(
        "job_failure_id", signature("job_step_failure_message").alias("signature")
    )
    rows = clustered_df.join(signatures_df, "job_failure_id").collect()
    cluster_sizes = Counter(row.cluster_id for row in rows)
    error_counts = defaultdict(Counter)
    for row in rows:
        assert (
            row.cluster_id in range(40)
            and row.cluster_rows == cluster_sizes[row.cluster_id]
        )
        if row.job_step_message_id > 0:
            error_counts[row.cluster_id][row.job_step_message_id] += 1
    majority_count = sum(max(counts.values()) for counts in error_counts.values())
    assert (
        majority_count / sum(counts.total() for counts in error_counts.values()) > 0.85
    )
    assert len({(row.signature, row.cluster_id) for row in rows}) == len(
        {r.signature for r in rows}
    )
    stored_df = read_result(spark, str(tmp_path), "clusters").filter(
        "example_message != ''"
    )
    assert dict(values(stored_df, "cluster_id", "cluster_rows")) == cluster_sizes


@pytest.mark.parametrize("messages", [["42"], ["disk full", "Disk full", "link down"]])
def test_fewer_messages_than_clusters(spark, tmp_path, messages):
    rows = [
        failure_row(n, job_step_failure_message=text) for n, text in enumerate(messages)
    ]
    clustered_df = learning.cluster_failure_messages(
        spark, write_tables(tmp_path, failures=rows)
    )
    assert len(set(values(clustered_df, "cluster_id"))) == len(
        {text.lower() for text in messages}
    )


def test_extracts_templates_and_slot_values(spark):
    hosts = ["ash", "birch", "cedar", "dogwood"]
    users = ["ann", "bo", "cy", "di"]
    messages = [f"Login of {user} on {host} failed" for user in users for host in hosts]
    messages += [
        "Copy of 'my file' took 1:12.",
        "Run ended well",
        "Run ended badly",
        None,
        "",
    ]
    messages += ["Crash\r\n" + "\tat line 7\r\n" * depth for depth in (1, 3)]
    rows = [
        history_row(instance_id, message=text)
        for instance_id, text in enumerate(messages)
    ]
    tagged_df = message_templates.tag_messages(
        make_df(spark, "run_history", rows + rows)
    )
    actual = [
        row[1:] for row in values(tagged_df, "instance_id", "template", "slot_values")
    ]
    assert actual == [
        *[
            ("Login of <*> on <*> failed", [[user], [host]])
            for user in users
            for host in hosts
        ],
        ("Copy of <*> took <*>:<*>.", [["'my file'"], ["1"], ["12"]]),
        ("Run ended well", []),
        ("Run ended badly", []),
        (None, None),
        ("", []),
        ("Crash\nat line <*> <+>\n", [["7"]]),
        ("Crash\nat line <*> <+>\n", [["7", "7", "7"]]),
    ]


def test_template_mining_iterates_until_convergence(spark):
    # Each token position reaches four variants only after the previous one becomes a slot.
    messages = [
        " ".join(["Saw", *["1"] * position, token, *["w"] * (4 - position)])
        for position in range(5)
        for token in ("xyz" if position else "wxyz")
    ]
    rows = [
        history_row(instance_id, message=text)
        for instance_id, text in enumerate(messages)
    ]
    tagged_df = message_templates.tag_messages(make_df(spark, "run_history", rows))
    assert set(values(tagged_df, "template")) == {"Saw <*> <*> <*> <*> <*>"}


def test_top_templates_cover_nearly_all_messages(spark, medium_fleet):
    tagged_df = learning.mine_message_templates(spark, medium_fleet).dropna()
    template_counts = values(tagged_df.groupBy("template_id").count(), "count")
    assert sum(template_counts[-50:]) > 0.99 * sum(template_counts)


def test_templates_and_slot_values_reconstruct_messages(spark, medium_fleet):
    history_df = FleetTables(spark, medium_fleet).run_history
    tagged_df = learning.mine_message_templates(spark, medium_fleet).dropna()
    for row in tagged_df.join(history_df, ["server_name", "instance_id"]).collect():
        slots, lines = iter(row.slot_values), []
        for line in row.template.split("\n"):
            text = line.removesuffix(message_templates.REPEAT_MARKER).replace("%", "%%")
            line_slots = list(
                itertools.islice(slots, text.count(message_templates.SLOT))
            )
            fmt = text.replace(message_templates.SLOT, "%s")
            lines += [fmt % args for args in zip(*line_slots, strict=True)] or [
                fmt % ()
            ]
        assert next(slots, None) is None
        original = re.split(r"[\r\n]+", row.message)
        assert deduplicate_consecutive_lines(
            re.split(r"[\r\n]+", "\n".join(lines))
        ) == deduplicate_consecutive_lines(original)


def deduplicate_consecutive_lines(lines):
    return [tokens for tokens, _ in itertools.groupby(map(str.split, lines)) if tokens]


def test_detects_anomalies_on_any_date_without_gap_filling_outlier_dates(spark):
    runs_by_day = {
        -days_ago: 60 if days_ago == 730 else 4 for days_ago in range(720, 740)
    }
    runs_by_day |= {-40_000: 4, 0: 1, 3: 60}
    history = [
        history_row(100 * day + run, status=1, start=NOW + timedelta(days=day))
        for day, run_count in runs_by_day.items()
        for run in range(run_count)
    ]
    scored_df = server_anomalies.detect_anomalies(
        make_df(spark, "run_history", history),
        make_df(spark, "backup_headers", []),
        NOW,
    )
    assert values(scored_df, "day", "is_anomaly") == [
        ((NOW + timedelta(days=day)).date(), run_count == 60)
        for day, run_count in sorted(runs_by_day.items())
    ]


def test_detects_only_injected_anomalies(spark):
    def days_ago(offset):
        return NOW - timedelta(days=offset)

    history, headers = [], []
    for offset in range(1, 21):
        run_count = 0 if offset == 4 else 30 + offset % 3
        history += [
            history_row(
                100 * offset + run,
                status=0 if offset == 9 and run % 2 else 1,
                start=days_ago(offset),
                seconds=3000 if offset == 12 else 60 + offset,
            )
            for run in range(run_count)
        ]
        backup_size = 1000 if offset == 15 else 10**9
        headers.append(
            header_row(
                f"/{offset}",
                backup_set_guid=str(offset),
                backup_finish_date=days_ago(offset),
                backup_size=backup_size,
            )
        )
    history += [
        history_row(run, server_name="young", start=days_ago(3)) for run in range(90)
    ]
    scored_df = server_anomalies.detect_anomalies(
        make_df(spark, "run_history", history),
        make_df(spark, "backup_headers", headers),
        NOW,
    )
    assert values(scored_df.filter("is_anomaly"), "day", "main_signal") == [
        (days_ago(15).date(), "backup_bytes low"),
        (days_ago(12).date(), "typical_seconds high"),
        (days_ago(9).date(), "failed_runs high"),
        (days_ago(4).date(), "runs low"),
    ]
