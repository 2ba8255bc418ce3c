"""Render unsent ledger rows into one HTML digest per job.

Digests are outbox rows. Spark tasks never send email, since a task retry would send duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    lit,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from fleetledger.functions import html
from fleetledger.functions.clock import HOUR, floor_time
from fleetledger.operators.joins import lookup_join, disable_broadcast
from fleetledger.operators.ledger import filter_pending

# Job names in alerts are truncated to this many characters.
JOB_NAME_WIDTH = 100
# A message is one Spark row, which must stay under 2 GiB including its headers and list of ids.
MAX_DIGEST_BYTES = 1_900_000_000

_TEXT_CELLS = (
    "job_failure_step_name",
    "job_failure_message",
    "job_step_failure_message",
)

MESSAGE_COLUMNS = [
    "job_id",
    "server_name",
    "profile_name",
    "recipients",
    "subject",
    "body_format",
    "body",
    "failure_count",
    "job_failure_ids",
]


@dataclass(frozen=True)
class AlertPolicy:
    """Routing and delivery settings for failure alerts.

    Attributes:
        default_recipient: Fallback address for jobs with no address configured.
        profile: Mail profile that the sender should use.
        keep_unrouted: Whether failures with no recipient stay pending, to be sent once their
            job has an address. Otherwise they are marked sent along with the rest.
    """

    default_recipient: str | None = None
    profile: str = "Default Public Profile"
    keep_unrouted: bool = True


def resolve_recipients(jobs: DataFrame, default: str | None = None) -> DataFrame:
    """Add ``recipients``: the job's address (even if empty), or ``default`` if it is null."""
    return jobs.withColumn("recipients", coalesce("job_alert_send_email", lit(default)))


def count_pending(ledger: DataFrame) -> DataFrame:
    """Count unsent rows per server, omitting servers with none."""
    return (
        filter_pending(ledger)
        .groupBy("server_name")
        .agg(count("*").alias("server_unsent_rows"))
    )


def summarize_pending_jobs(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return jobs that have unsent rows, with the row count and oldest failure time."""
    backlog = (
        filter_pending(ledger)
        .groupBy("job_id")
        .agg(
            count("*").alias("unsent_rows"),
            F.min("job_failure_time").alias("oldest_failure_time"),
        )
    )
    return jobs.join(backlog, "job_id")


def build_pending_backlog(
    ledger: DataFrame, jobs: DataFrame, default: str | None = None
) -> DataFrame:
    """Summarize each job's pending failures and recipients for the next alert run."""
    with_recipients = resolve_recipients(summarize_pending_jobs(ledger, jobs), default)
    return lookup_join(with_recipients, count_pending(ledger), ["server_name"]).select(
        "job_id",
        "server_name",
        "job_name",
        "recipients",
        col("job_alert_send_email").isNull().alias("uses_default"),
        "unsent_rows",
        "server_unsent_rows",
        "oldest_failure_time",
    )


def format_alert_times(ledger: DataFrame) -> DataFrame:
    """Add ``start_text`` and ``failure_text``, the timestamps formatted for display in alerts."""
    return ledger.withColumns(
        {
            "start_text": html.format_alert_time("job_start_time"),
            "failure_text": html.format_alert_time("job_failure_time"),
        }
    )


def render_failure_rows(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Render each unsent ledger row as an HTML table row in ``row_html``."""
    return _with_row_html(
        lookup_join(
            filter_pending(ledger), jobs.select("job_id", "job_name"), ["job_id"]
        )
    )


def collect_digest_rows(
    ledger: DataFrame, jobs: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate unsent rows, oldest first, grouped by job and any ``within`` columns.

    Adds ``failure_count``, ``job_failure_ids`` and ``rows_html`` to the columns of ``jobs``.
    A group that exceeds :data:`MAX_DIGEST_BYTES` fails the query; it is never truncated or split.
    """
    group_key = ["job_id", *within]
    job_lookup = disable_broadcast(
        jobs.select("job_id", "job_name", struct(*jobs.columns).alias("job"))
    )
    # Render the HTML only after the shuffle.
    rendered = _with_row_html(
        lookup_join(filter_pending(ledger), job_lookup, ["job_id"]).repartition(
            *group_key
        )
    )

    # Check the size with a window, which can spill to disk, before collecting the rows in memory.
    digest_bytes = F.sum(octet_length("row_html")).over(Window.partitionBy(group_key))
    size_error = format_string(
        "The unsent rows of job %d do not fit into one message", "job_id"
    )
    checked_html = when(
        digest_bytes > MAX_DIGEST_BYTES, raise_error(size_error)
    ).otherwise(col("row_html"))
    entry = struct("job_failure_time", "instance_id", "job_failure_id", "row_html")
    return (
        rendered.withColumn("row_html", checked_html)
        .groupBy(*group_key, "job")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            "job.*",
            *within,
            size("entries").cast("long").alias("failure_count"),
            col("entries.job_failure_id").alias("job_failure_ids"),
            array_join("entries.row_html", "").alias("rows_html"),
        )
    )


def render_digests(
    ledger: DataFrame, jobs: DataFrame, policy: AlertPolicy
) -> DataFrame:
    """Render a complete message for each job with unsent rows, whether or not it has a recipient.

    The banner counts unsent rows for the whole server; ``failure_count`` counts those in the message.
    """
    headers = lookup_join(
        _build_message_headers(jobs, policy), count_pending(ledger), ["server_name"]
    )
    content = {
        "profile_name": lit(policy.profile),
        "body_format": lit("html"),
        "body": html.body("server_name", "server_unsent_rows", "rows_html"),
    }
    digests = collect_digest_rows(ledger, headers)
    return digests.withColumns(content).select(MESSAGE_COLUMNS)


def outbox_messages(
    ledger: DataFrame, jobs: DataFrame, policy: AlertPolicy
) -> DataFrame:
    """Render digests for jobs that have a recipient."""
    return render_digests(ledger, _filter_jobs_with_recipients(jobs, policy), policy)


def hourly_digests(
    ledger: DataFrame, jobs: DataFrame, policy: AlertPolicy
) -> DataFrame:
    """Render unsent rows grouped by job and clock hour, for jobs that have a recipient."""
    with_hour = ledger.withColumn("hour_start", floor_time("job_failure_time", HOUR))
    headers = _build_message_headers(_filter_jobs_with_recipients(jobs, policy), policy)
    return collect_digest_rows(with_hour, headers, ["hour_start"]).select(
        "job_id",
        "hour_start",
        "recipients",
        "subject",
        "failure_count",
        "job_failure_ids",
        "rows_html",
    )


def get_failure_ids_to_acknowledge(
    ledger: DataFrame, jobs: DataFrame, policy: AlertPolicy
) -> DataFrame:
    """Return the ids to mark as sent once the messages built from the same inputs are written."""
    eligible_jobs = (
        _filter_jobs_with_recipients(jobs, policy) if policy.keep_unrouted else jobs
    )
    to_acknowledge = lookup_join(
        filter_pending(ledger),
        disable_broadcast(eligible_jobs),
        ["job_id"],
        "left_semi",
    )
    return to_acknowledge.select("job_failure_id")


def explode_message_failures(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per failure id, keeping the message's other columns."""
    return messages.withColumn("job_failure_id", explode("job_failure_ids"))


def _with_row_html(failures: DataFrame) -> DataFrame:
    job_name = substring("job_name", 1, JOB_NAME_WIDTH)
    row_html = html.render_table_row(
        job_name, "start_text", "failure_text", *_TEXT_CELLS
    )
    return format_alert_times(failures).withColumn("row_html", row_html)


def _filter_jobs_with_recipients(jobs: DataFrame, policy: AlertPolicy) -> DataFrame:
    return resolve_recipients(jobs, policy.default_recipient).filter(
        col("recipients").isNotNull()
    )


def _build_message_headers(jobs: DataFrame, policy: AlertPolicy) -> DataFrame:
    subject = html.subject("server_name").alias("subject")
    with_recipients = resolve_recipients(jobs, policy.default_recipient)
    return with_recipients.select(
        "job_id", "server_name", "job_name", "recipients", subject
    )
