"""Test data quality checks, audit sampling and alerts from run result files. Corrupted documents are synthetic."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerloom.alerts.balance import sweep_alert_thresholds
from ledgerloom.alerts.queries import (
    alert_date_sensitivity,
    balance_ratio_check,
    run_results_alerts,
)
from ledgerloom.models.queries import invoice_date_mapping_build
from ledgerloom.quality.checks import (
    ALERT_TAG,
    DailyUniqueKeyCheck,
    UniqueKeyCheck,
    RowCheck,
    not_null,
    run_checks,
    unique,
)
from ledgerloom.quality.queries import invoice_audit_sample, invoice_source_checks
from ledgerloom.quality.run_results import result_items
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.schemas import INVOICE_SCHEMA
from ledgerloom.storage.warehouse import Warehouse
from tests.comparison import (
    assert_matches_named_sql,
    assert_matches_inline_sql,
    get_final_plan,
    values,
)
from tests.made_up import (
    append_source_file,
    make_invoice,
    generate_messy_tables,
    make_dated_invoice_tables,
    make_organization,
    write_source,
)


def test_null_handling_for_each_check_type(spark):
    df = spark.sql(
        "VALUES (1, 5), (1, 6), (1, NULL), (NULL, -1), (NULL, -1) AS rows (id, size)"
    )
    checks = [
        not_null("id"),
        unique("id"),
        UniqueKeyCheck("unique_pair", ("id", "size")),
        RowCheck("positive", "size > 0", tags=(ALERT_TAG,)),
        RowCheck("small", "size < 10"),
    ]
    assert values(
        run_checks(df, checks),
        "check_name",
        "rows_checked",
        "failures",
        "passed",
        "alerts",
    ) == [
        ("not_null_id", 5, 2, False, False),
        ("positive", 5, 2, False, True),
        ("small", 5, 0, True, False),
        ("unique_id", 5, 1, False, False),
        ("unique_pair", 5, 1, False, False),
    ]
    assert [check.violations(df).count() for check in checks] == [2, 1, 1, 2, 0]
    for check in checks:
        assert values(spark.sql(check.query("{rows}"), rows=df)) == values(
            check.listing(df)
        )


@pytest.mark.parametrize(
    "repeated", [[], [(1, date(1969, 12, 31))], [(None, date(1970, 3, 5))], [(1, None)]]
)
def test_daily_unique_key_check_detects_all_duplicates(spark, repeated):
    days = [None, *(date(1969, 10, 1) + timedelta(offset) for offset in range(200))]
    df = spark.createDataFrame(
        [(key, day) for key in (None, 1) for day in days] + repeated,
        "key bigint, day date",
    )
    assert values(DailyUniqueKeyCheck("daily", ("key", "day")).violations(df)) == [
        (*row, 2) for row in repeated
    ]
    results = run_checks(
        df,
        [
            DailyUniqueKeyCheck("daily", ("key", "day")),
            RowCheck("late", "day < '1970-04-18'"),
        ],
    )
    assert values(results, "check_name", "failures") == [
        ("daily", len(repeated)),
        ("late", 2),
    ]


def test_source_checks_store_every_invoice_as_accepted_or_rejected(
    spark, messy, tmp_path
):
    failures = dict(
        values(invoice_source_checks(spark, messy, str(tmp_path)), "rule", "failures")
    )
    table = Warehouse.at(spark, str(tmp_path)).landed("screened_invoices")
    assert_matches_inline_sql(
        table.accepted().union(table.rejected().drop("broken_rules")),
        messy,
        "FROM invoices",
    )
    assert (
        table.rejected().where("size(broken_rules) > 0").count() == failures["any_rule"]
    )


def test_audit_sample_returns_expected_number_of_source_rows_per_status(spark, source):
    sample_df = invoice_audit_sample(spark, source)
    invoices_df = RawTables(spark, source).invoices
    assert Counter(values(sample_df, *INVOICE_SCHEMA)) <= Counter(values(invoices_df))
    assert_matches_inline_sql(
        sample_df.groupBy("status", "stratum_rows", "weight").count(),
        source,
        """SELECT status, count(*) AS stratum_rows, greatest(stratum_rows / 100, 1) AS weight,
                  least(stratum_rows, 100) AS count
           FROM invoices GROUP BY status""",
    )


@pytest.mark.parametrize(
    ("document", "items"),
    [
        (
            '{"results": [{"unique_id": "a"}, {"unique_id": "a", "failures": 3}]}',
            [("a", None)],
        ),
        (
            '{"results": [5, null, {"unique_id": "a", "failures": "3"}, {"unique_id": "b"}]}',
            [("a", None), ("b", None)],
        ),
        ('{"results": [{"unique_id": "\\u00e4", "failures": 3}]}', [("ä", 3)]),
        ('{"results": [{"unique_id": "a", "failures": 3}]}] and more', []),
        ('{"results": [{"unique_id": "a", "failures": 3}], "time": NaN}', []),
        ('{"results": [{"unique_id": "a", "failures": 3}], "metadata": {"cut', []),
        ('{"results": {"unique_id": "a", "failures": 3}}', []),
        (
            r'{"results": ["{\"unique_id\": \"a\", \"failures\": 9}", {"unique_id": "a", "failures": 0}]}',
            [("a", 0)],
        ),
        (
            '{"results": [[{"unique_id": "a", "failures": 9}], {"unique_id": "_b", "failures": 1}]}',
            [("_b", 1)],
        ),
    ],
)
def test_parses_items_from_result_document(spark, document, items):
    run_results = spark.sql("SELECT :document AS document", {"document": document})
    assert values(result_items(run_results), "unique_id", "failures") == items


def test_result_document_is_parsed_once(spark, sample):
    plan = get_final_plan(
        result_items(RawTables(spark, sample).read("run_results")).where("failures > 0")
    )
    assert plan.count("from_json(ArrayType") == 1


def test_task_alert_message_includes_non_null_fields(spark, source):
    alerts = run_results_alerts(spark, source)
    assert_matches_named_sql(alerts.drop("message"), source, "failed_alerting_checks")
    message_fields = (
        "dag_id",
        "task_id",
        "run_id",
        "unique_id",
        "failures",
        "log_url",
        "compiled_code",
    )
    for alert in alerts.collect():
        assert all(
            str(alert[name]) in alert.message
            for name in message_fields
            if alert[name] is not None
        )


def test_rerun_stores_only_new_task_alerts(spark, tmp_path):
    tables = generate_messy_tables(seed=2)
    source = write_source(tmp_path, check_nodes=tables["check_nodes"])
    for batch in (tables["run_results"][:120], [], tables["run_results"][120:]):
        append_source_file(source, "run_results", batch)
        alerts = run_results_alerts(spark, source, source)
    assert_matches_named_sql(alerts.drop("message"), source, "failed_alerting_checks")


def test_result_files_are_reparsed_only_when_alerting_checks_change(
    spark, tmp_path, monkeypatch
):
    def count_and_parse(run_results):
        parsed_counts.append(run_results.count())
        return result_items(run_results)

    monkeypatch.setattr("ledgerloom.alerts.notices.result_items", count_and_parse)
    tables = generate_messy_tables(seed=2)
    parsed_counts = []
    results = tables["run_results"]
    nodes = tables["check_nodes"]
    source = write_source(tmp_path, check_nodes=nodes[:1])
    batches = [("run_results", rows) for rows in (results[:120], [], results[120:])] + [
        ("check_nodes", nodes[1:])
    ]
    for table_name, rows in batches:
        append_source_file(source, table_name, rows)
        alerts = run_results_alerts(spark, source, source)
    assert parsed_counts == [120, 80, 200]
    assert_matches_named_sql(alerts.drop("message"), source, "failed_alerting_checks")


def test_date_sensitivity_matches_running_the_check_once_per_seed(
    spark, messy, tmp_path
):
    def count_alert_days(source: str) -> Counter:
        return Counter(
            row.organization_id for row in balance_ratio_check(spark, source).collect()
        )

    def write_resampled_source(seed: int) -> str:
        tables = generate_messy_tables(seed=1)
        sampled_dates = dict(
            invoice_date_mapping_build(spark, messy, seed=seed).collect()
        )
        for row in tables["map_invoice_dates"]:
            row["random_date"] = row["random_date"] and (
                sampled_dates.get(row["parent_invoice_id"]) or row["random_date"]
            )
        return write_source(tmp_path / str(seed), **tables)

    baseline = count_alert_days(messy)
    seed1_counts = count_alert_days(write_resampled_source(1))
    seed2_counts = count_alert_days(write_resampled_source(2))
    assert baseline != seed1_counts != seed2_counts
    assert values(alert_date_sensitivity(spark, messy, draws=2)) == [
        (
            key,
            baseline[key],
            (seed1_counts[key] + seed2_counts[key]) / 2,
            ((key in seed1_counts) + (key in seed2_counts)) / 2,
        )
        for key in sorted(baseline | seed1_counts | seed2_counts)
    ]


def test_date_sensitivity_excludes_payments_without_frozen_date(spark, tmp_path):
    tables = make_dated_invoice_tables(
        (date(2023, 2, 1), make_invoice(1, "paid", "10"))
    )
    tables["invoices"].append(make_invoice(1, "paid", "10", parent_invoice_id=5))
    source = write_source(
        tmp_path, organizations=[make_organization(1, date(2023, 1, 1))], **tables
    )
    assert values(alert_date_sensitivity(spark, source)) == []


def test_ratio_threshold_below_one_is_rejected(spark):
    with pytest.raises(ValueError, match="below 1"):
        sweep_alert_thresholds(spark.range(0), [Decimal("0.5")])
