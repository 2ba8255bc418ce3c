"""Edit alert routes, the only manually maintained part of the job dimension.

An edit specifies a job, a ``route`` and its new ``value``; a null value clears the route. Routes
without an edit are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    isnull,
    map_contains_key,
    map_from_entries,
    struct,
    when,
)

from fleetledger.functions.basic import is_true
from fleetledger.schemas import JOB_KEY, STRING, build_schema
from fleetledger.sources.tables import lowercase_guids

#: Maps each route to its column in the job dimension.
ROUTES = {
    "sms": "job_alert_send_sms",
    "email": "job_alert_send_email",
    "ticket": "job_alert_ticket_register",
}
ROUTE_EDITS = build_schema(
    server_name=STRING, job_id_guid=STRING, route=STRING, value=STRING
)


def validate_edits(jobs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one ``edit_result`` per job and route: ``set``, ``cleared`` or ``rejected``.

    ``reason`` explains a rejection: an unknown job, an unknown route or conflicting edits.
    Deleted and disabled jobs accept edits, and identical edits are deduplicated.
    """
    value_struct = struct("value")
    deduplicated = (
        lowercase_guids(edits.select(ROUTE_EDITS.names))
        .groupBy(*JOB_KEY, "route")
        .agg(
            F.max("value").alias("value"),
            (F.min(value_struct) != F.max(value_struct)).alias("disagree"),
        )
    )
    reason = (
        when(col("job_id").isNull(), "unknown_job")
        .when(~is_true(col("route").isin(*ROUTES)), "unknown_route")
        .when(col("disagree"), "conflicting_edits")
    )
    result = (
        when(reason.isNotNull(), "rejected")
        .when(isnull("value"), "cleared")
        .otherwise("set")
    )
    return deduplicated.join(jobs.select(*JOB_KEY, "job_id"), JOB_KEY, "left").select(
        *ROUTE_EDITS.names, result.alias("edit_result"), reason.alias("reason")
    )


def apply_edits(jobs: DataFrame, validated_edits: DataFrame) -> DataFrame:
    """Apply edits accepted by :func:`validate_edits` to the dimension and flag ``changed`` rows."""
    updates = (
        validated_edits.filter(col("reason").isNull())
        .groupBy(JOB_KEY)
        .agg(map_from_entries(collect_list(struct("route", "value"))).alias("wanted"))
    )
    updated_cols = {
        column: when(map_contains_key("wanted", route), col("wanted")[route]).otherwise(
            col(column)
        )
        for route, column in ROUTES.items()
    }
    return (
        jobs.join(updates, JOB_KEY, "left")
        .withColumn("changed", array(*updated_cols.values()) != array(*updated_cols))
        .withColumns(updated_cols)
        .select(*jobs.columns, "changed")
    )


def summarize_routes(
    jobs: DataFrame, validated_edits: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each job's routes, email edit result, alert recipients and failure count."""
    email_results = validated_edits.filter(col("route") == "email").select(
        *JOB_KEY, "edit_result"
    )
    return (
        jobs.join(
            messages.select("job_id", "recipients", "failure_count"), "job_id", "left"
        )
        .join(email_results, JOB_KEY, "full")
        .select(
            *JOB_KEY, "edit_result", *ROUTES.values(), "recipients", "failure_count"
        )
    )
