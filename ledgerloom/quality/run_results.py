"""Parsing and analysis of the JSON result documents written by check tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.partitions import ensure_min_parallelism
from ledgerloom.operators.timeline import Timeline
from ledgerloom.quality.checks import ALERT_TAG
from ledgerloom.storage.scratch import materialize

# Every JSON string, key or value, is prefixed with an underscore before parsing. This distinguishes an item
# that is a JSON object from a string that contains a serialized object.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'
_ITEM_SCHEMA = "_unique_id STRING, _failures BIGINT, _compiled_code STRING"

# Items are first parsed as strings, so that a schema mismatch in one doesn't null out the others.
_SENTINEL_SCHEMA = "ARRAY<STRUCT<_results: ARRAY<STRING>, seal: BIGINT>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_items(run_results: DataFrame) -> DataFrame:
    """Add an ``items`` array with the ``unique_id``, ``failures`` and ``compiled_code`` of each result object.

    ``items`` is null unless the whole ``document`` is valid JSON with a results list. Spark's parser ignores text
    after the first value, so the document is wrapped in an array whose second element must be a sentinel.
    """

    def strip_prefixes(item: Column) -> Column:
        unique_id, code = (
            F.regexp_replace(item[name], "^_", "")
            for name in ("_unique_id", "_compiled_code")
        )
        return F.struct(
            unique_id.alias("unique_id"),
            item["_failures"].alias("failures"),
            code.alias("compiled_code"),
        )

    sentinel = F.xxhash64("document")
    prefixed_json = F.regexp_replace("document", _JSON_STRING, '"_$1')
    wrapped_json = F.concat(
        F.lit("["), prefixed_json, F.lit(',{"seal":'), sentinel, F.lit("}]")
    )
    is_valid_json = (F.size("parsed") == 2) & (F.get("parsed", 1).seal == sentinel)
    objects = F.filter(
        F.get("parsed", 0)["_results"], lambda item: item.startswith("{")
    )
    items = F.transform(
        F.transform(objects, lambda item: F.from_json(item, _ITEM_SCHEMA)),
        strip_prefixes,
    )
    parsed = ensure_min_parallelism(run_results).withColumn(
        "parsed", F.from_json(wrapped_json, _SENTINEL_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn("items", F.when(is_valid_json, items)).drop("parsed")


def result_items(run_results: DataFrame) -> DataFrame:
    """Explode each task run into one row per check, keeping the check's first item. Skip unparseable documents."""
    deduplicated_items = F.filter(
        "items",
        lambda item, index: F.array_position("items.unique_id", item.unique_id)
        == index + 1,
    )
    task_columns = [column for column in run_results.columns if column != "document"]
    # With a plain inline, Spark could infer a filter for empty arrays, which would parse every document again.
    return (
        with_parsed_items(run_results)
        .select(*task_columns, F.inline_outer(deduplicated_items))
        .where("unique_id IS NOT NULL")
    )


def find_missing_check_results(
    run_results: DataFrame, check_nodes: DataFrame
) -> DataFrame:
    """Return expected checks with no valid failure count, each with the ``reason`` and its last valid count.

    Task ``test.X`` is expected to report a count for every check that depends only on ``model.X``.
    """
    model = F.get("depends_on", 0)
    expected_checks = check_nodes.where(
        (F.size(F.array_distinct("depends_on")) == 1) & model.startswith("model.")
    ).select(
        F.concat(F.lit("test"), F.substr(model, F.lit(len("model.")))).alias("task_id"),
        "unique_id",
        F.array_contains("tags", ALERT_TAG).eqNullSafe(True).alias("alerting"),
    )
    position = F.array_position("items.unique_id", F.col("unique_id")).cast("int")
    failures = F.get("items.failures", position - 1)
    reason = (
        F.when(F.zeroifnull(F.octet_length("document")) == 0, "no_document")
        .when(F.isnull("items"), "unreadable")
        .when(position == 0, "absent")
        .when(failures.isNull() | (failures < 0), "no_count")
    )
    check_result = F.struct(
        F.col("started_at").alias("last_verdict_at"), failures.alias("last_failures")
    )
    expected_runs = with_parsed_items(
        run_results.where(F.col("task_id").startswith("test."))
    ).join(expected_checks, "task_id")
    expected_runs = expected_runs.select(
        F.struct("unique_id", "dag_id", "task_id").alias("duty"),
        "result_id",
        "run_id",
        "started_at",
        "alerting",
        reason.alias("reason"),
        F.when(failures >= 0, check_result).alias("verdict"),
    )
    return (
        Timeline.of(
            materialize(expected_runs, "duties"), "duty", ["started_at", "result_id"]
        )
        .with_previous("last", "verdict")
        .rows.where("reason IS NOT NULL")
        .select(
            "result_id",
            "duty.*",
            "run_id",
            "started_at",
            "reason",
            "alerting",
            "last.*",
        )
    )


def compute_weekly_check_history(items: DataFrame) -> DataFrame:
    """Count total, failed and errored runs per check and week. An errored run has no failure count."""
    is_failed = F.col("failures") > 0
    return items.groupBy(
        "unique_id", F.trunc(F.col("started_at").cast("date"), "week").alias("week")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(is_failed).alias("failed_runs"),
        F.count_if(F.isnull("failures")).alias("broken_runs"),
        F.max("failures").alias("max_failures"),
        F.max(F.when(is_failed, F.col("started_at"))).alias("last_failed_at"),
    )


def find_check_incidents(items: DataFrame) -> DataFrame:
    """Group consecutive failed runs per DAG and check into incidents ending at the next pass. Ignore errored runs."""
    order_columns = ["started_at", "result_id"]
    # Materialize so that the documents are parsed only once.
    runs = materialize(
        items.where("failures IS NOT NULL").select(
            F.struct("dag_id", "unique_id").alias("check"),
            *order_columns,
            "failures",
            F.when(F.col("failures") <= 0, F.struct(*order_columns)).alias("pass"),
        ),
        "check-runs",
    )
    return (
        Timeline.of(runs, "check", order_columns)
        .with_next("next_pass", "pass")
        .rows.where("failures > 0")
        .groupBy("check.dag_id", "check.unique_id", "next_pass")
        .agg(
            F.count("*").alias("failed_runs"),
            F.max("failures").alias("max_failures"),
            F.min("started_at").alias("first_failed_at"),
        )
        .withColumn("recovered_at", F.col("next_pass.started_at"))
        .drop("next_pass")
    )
