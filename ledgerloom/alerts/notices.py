"""Build notifications for failed data quality checks, each with a preformatted message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import seconds_between
from ledgerloom.quality.checks import ALERT_TAG
from ledgerloom.quality.run_results import result_items
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.tables import AppendOnlyTable

# Label-to-column mappings for each message type. Each entry is rendered as one line.
_RUN_MESSAGE_FIELDS = {
    "Workflow": "dag_id",
    "Task": "task_id",
    "Run": "run_id",
    "Started": "started_at",
    "Ended": "ended_at",
    "Seconds": "duration_seconds",
    "Log": "log_url",
}
LOAD_MESSAGE_FIELDS = _RUN_MESSAGE_FIELDS | {"Failing rows": "failures_query"}
TASK_MESSAGE_FIELDS = _RUN_MESSAGE_FIELDS | {"Query": "compiled_code"}


def build_load_notifications(check_results: DataFrame) -> DataFrame:
    """Build a notification for each failed, alert-enabled check in a load's stored check results."""
    return (
        check_results.where("alerts AND NOT passed")
        .select(
            "dag_id",
            "run_id",
            "task_id",
            "check_name",
            "started_at",
            "ended_at",
            _duration_seconds(),
            "log_url",
            "failures",
            "failures_query",
        )
        .withColumn("message", _format_message("check_name", LOAD_MESSAGE_FIELDS))
    )


def build_task_notifications(items: DataFrame, check_nodes: DataFrame) -> DataFrame:
    """Build a notification for each check task result item that has failures and whose check has ``ALERT_TAG``."""
    return (
        items.where("failures > 0")
        .join(_filter_alerting_checks(check_nodes), "unique_id", "semi")
        .select(
            "result_id",
            "unique_id",
            "dag_id",
            "task_id",
            "run_id",
            "started_at",
            "ended_at",
            _duration_seconds(),
            "log_url",
            "failures",
            "compiled_code",
        )
        .withColumn("message", _format_message("unique_id", TASK_MESSAGE_FIELDS))
    )


def store_task_notifications(
    alerts_table: AppendOnlyTable,
    processed_table: AppendOnlyTable,
    run_results: DataFrame,
    check_nodes: DataFrame,
) -> DataFrame:
    """Append new task notifications to ``alerts_table`` and return the full table.

    ``processed_table`` stores a hash of each result file and the set of alert-enabled checks, so a file is
    reparsed only if either has changed. It is written last so that an interrupted run loses no alerts.
    """
    (checks_hash,) = (
        _filter_alerting_checks(check_nodes)
        .distinct()
        .agg(F.bit_xor(F.xxhash64("unique_id")))
        .first()
    )
    digests = run_results.select(
        "result_id",
        F.xxhash64("document", F.lit(checks_hash).cast("long")).alias("digest"),
    )
    if processed_table.exists():
        digests = materialize(
            digests.join(processed_table.read(), digests.columns, "anti"),
            "unexamined-results",
        )
        if digests.isEmpty():
            return alerts_table.read()
        run_results = run_results.join(digests, "result_id", "semi")
    notifications = build_task_notifications(result_items(run_results), check_nodes)
    if alerts_table.exists():
        alerts_table.extend(
            notifications.join(alerts_table.read(), ["result_id", "unique_id"], "anti")
        )
    else:
        alerts_table.append(notifications)
    processed_table.append(digests)
    return alerts_table.read()


def _filter_alerting_checks(check_nodes: DataFrame) -> DataFrame:
    return check_nodes.where(F.array_contains("tags", ALERT_TAG)).select("unique_id")


def _duration_seconds() -> Column:
    return (
        seconds_between("started_at", "ended_at")
        .cast("double")
        .alias("duration_seconds")
    )


def _format_message(check_column: str, fields: dict[str, str]) -> Column:
    """Format a header for the check named in ``check_column``, followed by one line per non-null field."""
    header = F.format_string("Check %s has %d failures.", check_column, "failures")
    return F.concat_ws(
        "\n",
        header,
        *(F.concat(F.lit(f"{label}: "), column) for label, column in fields.items()),
    )
