"""Tests for rendering alerts and aggregating failures into messages."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import explode, lit, sequence

from fleetledger import FleetTables, Monitor
from fleetledger.operators import alerts
from fleetledger.operators.alerts import AlertPolicy
from fleetledger.schemas import SENT
from tests.builders import NOW, failure_row, make_df, job_row, values, write_tables


def test_renders_complete_alert_message(spark):
    failure = failure_row(
        7,
        at=datetime(2024, 3, 5, 1, 2, 59),
        job_start_time=datetime(2023, 12, 25, 0, 0),
        job_failure_message="",
        job_step_failure_message='a<b & "c">\r\n',
    )
    failures_df = make_df(
        spark, "failures", [failure, failure_row(8, 2), failure_row(9, **{SENT: True})]
    )
    jobs_df = make_df(
        spark,
        "jobs",
        [job_row(1, "a", job_alert_send_email="a@x.example"), job_row(2, "b")],
    )
    (message,) = alerts.outbox_messages(failures_df, jobs_df, AlertPolicy()).collect()

    assert (message.subject, message.recipients) == (
        "Failed Job Alert: srv",
        "a@x.example",
    )
    assert (message.failure_count, message.job_failure_ids) == (1, [7])
    assert message.body.startswith(
        "At least one failure has occurred on srv:<html><body><table"
    )
    assert ">Total Failed Jobs: 2</th>" in message.body
    assert message.body.endswith(
        '<tr><td valign="top">job a</td><td valign="top">Dec 25 2023 12:00AM</td>'
        '<td valign="top">Mar  5 2024  1:02AM</td><td valign="top">load</td><td valign="top"></td>'
        '<td valign="top">a&lt;b &amp; "c"&gt;&#x0D;\n</td></tr></table></body></html>'
    )


def test_truncates_job_names_before_escaping(spark):
    jobs_df = make_df(spark, "jobs", [job_row(1, "a", job_name="😀" * 99 + "&&")])
    rendered_df = alerts.render_failure_rows(
        make_df(spark, "failures", [failure_row(1)]), jobs_df
    )
    assert rendered_df.first().row_html.startswith(
        '<tr><td valign="top">' + "😀" * 99 + "&amp;</td>"
    )


def test_uses_default_recipient_only_for_null_address(spark):
    addresses = [None, "", "own@x.example"]
    jobs = [
        job_row(n, str(n), job_alert_send_email=address)
        for n, address in enumerate(addresses)
    ]
    resolved_df = alerts.resolve_recipients(
        make_df(spark, "jobs", jobs), "ops@x.example"
    )
    assert values(resolved_df, "job_id", "recipients") == [
        (0, "ops@x.example"),
        (1, ""),
        (2, addresses[2]),
    ]


@pytest.mark.parametrize("digests", [alerts.outbox_messages, alerts.hourly_digests])
def test_aggregates_large_backlog_into_one_ordered_message(spark, digests):
    count = 200_001
    failure_id_col = explode(sequence(lit(count), lit(1)).cast("array<long>"))
    failures_df = make_df(spark, "failures", [failure_row(1)]).withColumn(
        "job_failure_id", failure_id_col
    )
    jobs_df = make_df(spark, "jobs", [job_row(1, "a")])
    messages_df = digests(failures_df, jobs_df, AlertPolicy("ops@x.example"))
    assert values(messages_df, "failure_count", "job_failure_ids") == [
        (count, [*range(1, count + 1)])
    ]


def test_oversized_message_fails_before_publishing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts, "MAX_DIGEST_BYTES", 1000)
    failures = [*map(failure_row, range(1, 9)), failure_row(9, job_id=2)]
    tables_dir = write_tables(
        tmp_path, jobs=[job_row(1, "a"), job_row(2, "b")], failures=failures
    )
    monitor = Monitor.taking_over(
        FleetTables(spark, tables_dir), str(tmp_path / "state")
    )
    with pytest.raises(SparkRuntimeException, match="job 1 do not fit"):
        monitor.write_alerts(NOW, AlertPolicy("ops@x.example"))
    assert Monitor(spark, monitor.store.root).store.version == 1
