"""End-to-end load tests: what each load persists and how it resumes after a failure."""

import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.models.daily_fact import BALANCE
from ledgerloom.models.queries import frozen_mapping_extend
from ledgerloom.period import TODAY_ENV_VAR, Period
from ledgerloom.plans import loads
from ledgerloom.plans.commands import check_stored_models
from ledgerloom.plans.queries import (
    core_load_run,
    first_load_from_files,
    load_alert_notice,
    quality_check_suite,
    single_model_run_and_test,
)
from ledgerloom.plans.runs import CHECK_FAILURES, CHECK_RESULTS, LOAD_ALERTS
from ledgerloom.sources.queries import invoice_files_load
from ledgerloom.sources.schemas import INVOICE_SCHEMA, INVOICE_HEADER
from ledgerloom.storage.tables import TableNotFound
from ledgerloom.storage.warehouse import (
    DIMENSION_MODEL,
    FACT_MODEL,
    FROZEN_MAPPING,
    MAPPING_MODEL,
    MODELS,
    Warehouse,
)
from tests.comparison import assert_matches_named_sql, assert_matches_inline_sql, values
from tests.made_up import (
    make_invoice,
    make_dated_invoice_tables,
    make_organization,
    write_source,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, output):
    return Warehouse.at(spark, output)


def count_model_versions(warehouse) -> list[int]:
    return [len(warehouse.model(model).versions()) for model in MODELS]


def test_load_resumes_at_failed_fact_model_and_alerts_once(
    spark, messy, output, warehouse, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            loads,
            "daily_fact",
            lambda dimension, *_: dimension.where("raise_error('disk full')"),
        )
        with pytest.raises(Exception, match="disk full"):
            core_load_run(spark, messy, output, run_id="night's run")
    assert count_model_versions(warehouse) == [1, 1, 0]

    for _ in range(2):
        summary = core_load_run(spark, messy, output, run_id="night's run")
    assert count_model_versions(warehouse) == [1, 1, 1]
    assert [warehouse.model(model).current().notes["attempt"] for model in MODELS] == [
        1,
        1,
        2,
    ]
    assert_matches_named_sql(summary, messy, "core_load_run")
    assert_matches_named_sql(
        warehouse.model(FACT_MODEL).read(), messy, "organizations_daily_build"
    )
    assert warehouse.audit(CHECK_RESULTS).read().count() == 7
    (alert,) = warehouse.audit(LOAD_ALERTS).read().collect()
    assert alert.started_at <= alert.ended_at
    assert all(
        str(part) in alert.message for part in ("night's run", alert.failures, "<= 1.5")
    )


def test_check_results_accumulate_across_runs_and_clean_runs_do_not_alert(
    spark, empty, output, warehouse
):
    for run_id in ("monday", "tuesday"):
        core_load_run(spark, empty, output, run_id=run_id)
    assert values(warehouse.audit(CHECK_RESULTS).read().groupBy("run_id").count()) == [
        ("monday", 7),
        ("tuesday", 7),
    ]
    assert warehouse.audit(LOAD_ALERTS).read().isEmpty()


def test_check_suite_stores_results_without_writing_models(
    spark, messy, output, warehouse
):
    quality_check_suite(spark, messy, output, run_id="trial")
    assert values(warehouse.audit(CHECK_RESULTS).read(), "run_id") == [("trial",)] * 7
    assert count_model_versions(warehouse) == [0, 0, 0]


def test_load_does_not_reuse_check_suite_results_with_same_run_id(
    spark, empty, messy, output
):
    quality_check_suite(spark, empty, output, run_id="monday")
    assert_matches_named_sql(
        core_load_run(spark, messy, output, run_id="monday"), messy, "core_load_run"
    )


def test_check_suite_and_load_with_same_run_id_store_one_alert(
    spark, messy, output, warehouse
):
    quality_check_suite(spark, messy, output, run_id="monday")
    assert not warehouse.audit(LOAD_ALERTS).exists()
    core_load_run(spark, messy, output, run_id="monday")
    assert warehouse.audit(LOAD_ALERTS).read().count() == 1


def test_resumed_run_keeps_its_period_and_rejects_changed_settings(
    spark, messy, empty, output, warehouse, monkeypatch
):
    single_model_run_and_test(spark, empty, output, run_id="april")
    monkeypatch.setenv(TODAY_ENV_VAR, "2024-05-01")
    for source, period in ((empty, Period()), (messy, None)):
        with pytest.raises(ValueError, match="give a new run id"):
            core_load_run(spark, source, output, period, run_id="april")
    core_load_run(spark, empty, output, run_id="april")
    assert values(warehouse.model(FACT_MODEL).read(), "dt")[-1] == (date(2024, 4, 30),)


def test_load_discovers_statuses_from_invoices(spark, tmp_path, output, warehouse):
    day = date(2024, 1, 1)
    source = write_source(
        tmp_path,
        organizations=[make_organization(1, day)],
        **make_dated_invoice_tables((day, make_invoice(1, "disputed", "4"))),
    )
    summary = core_load_run(
        spark, source, output, Period(day, day), discover_statuses=True
    )
    assert sum(checks_run for (checks_run,) in values(summary, "checks_run")) == 7
    assert values(warehouse.model(FACT_MODEL).read(), "total_disputed_amount_usd") == [
        (4,)
    ]


def test_alert_includes_run_details_and_query_for_failing_rows(spark, messy, empty):
    (alert,) = load_alert_notice(spark, messy, run_id="monday").collect()
    assert_matches_named_sql(
        spark.newSession().sql(alert.failures_query), messy, "balance_ratio_check"
    )
    assert alert.listed_rows == alert.failures > 0
    assert (
        alert.duration_seconds
        == (alert.ended_at - alert.started_at).total_seconds()
        > 0
    )
    assert (alert.task_id, alert.log_url) == (
        f"test.{FACT_MODEL}",
        "https://jobs.example.invalid/log/monday",
    )
    assert all(str(value).rstrip("0") in alert.message for value in alert)
    assert load_alert_notice(spark, empty).isEmpty()


def test_stored_models_are_checked_without_source_data(
    spark, tmp_path, output, warehouse
):
    with pytest.raises(TableNotFound):
        check_stored_models(spark, output)
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    paid_invoice = make_invoice(1, "paid", "10")
    organizations = [
        make_organization(1, days[1], first_payment_date=days[0]),
        *(make_organization(key, None) for key in (2, 2, None)),
    ]
    source = write_source(
        tmp_path / "source",
        organizations=organizations,
        **make_dated_invoice_tables(*zip(days, [paid_invoice] * 3)),
    )
    core_load_run(spark, source, output)
    (tmp_path / "source").rename(tmp_path / "out of reach")

    assert values(check_stored_models(spark, output, run_id="look")) == [
        ("check_daily_ratio_above_50pct", 1, days[2], None, 2),
        ("first_payment_after_creation", 1, days[0], None, None),
        ("not_null_organization_id", None, None, None, None),
        ("unique_organization_id", 2, None, 2, None),
    ]
    results = (
        warehouse.audit(CHECK_RESULTS)
        .read()
        .select("kind", "check_name", "rows_checked", "failures")
    )
    assert values(results.where("kind = 'review'").drop("kind")) == values(
        results.where("kind = 'load'").drop("kind")
    )
    assert values(warehouse.audit(CHECK_FAILURES).read(), "run_id") == [("look",)] * 4
    (alert,) = warehouse.audit(LOAD_ALERTS).read().collect()
    assert check_stored_models(spark, output, FACT_MODEL).count() == alert.failures
    assert count_model_versions(warehouse) == [1, 1, 1]


def test_single_model_is_rebuilt_from_stored_upstream_model(
    spark, messy, empty, output, warehouse
):
    with pytest.raises(TableNotFound, match=DIMENSION_MODEL):
        single_model_run_and_test(spark, messy, output, model=MAPPING_MODEL)
    single_model_run_and_test(spark, empty, output, model=DIMENSION_MODEL)
    results = single_model_run_and_test(spark, messy, output, model=MAPPING_MODEL)
    failures = dict(values(results, "check_name", "failures"))
    assert failures == {"not_null_parent_invoice_id": 1, "unique_parent_invoice_id": 0}
    assert count_model_versions(warehouse) == [1, 1, 0]
    assert (
        warehouse.model(MAPPING_MODEL).read().where("random_date IS NOT NULL").isEmpty()
    )


def test_unknown_model_is_rejected(spark, messy):
    with pytest.raises(ValueError, match="must be among"):
        single_model_run_and_test(spark, messy, model="f_other")


def test_first_load_matches_regular_load_of_its_valid_rows_and_date_mapping(
    spark, source, tmp_path, output, warehouse
):
    summary = first_load_from_files(spark, source, output)
    assert values(summary, "model", "checks_run") == sorted(
        [(DIMENSION_MODEL, 3), (MAPPING_MODEL, 2), (FACT_MODEL, 2), ("invoices", 1)]
    )
    assert_matches_named_sql(
        warehouse.source_table("invoices"), source, "invoice_files_load"
    )
    assert_matches_inline_sql(
        warehouse.source_table("organizations"), source, "FROM organizations"
    )
    assert values(warehouse.source_table(FROZEN_MAPPING).drop("added")) == values(
        warehouse.model(MAPPING_MODEL).read()
    )

    table_names = ("organizations", "invoices", FROZEN_MAPPING)
    landed_source = write_source(
        tmp_path,
        **{
            name: warehouse.source_table(name).toArrow().to_pylist()
            for name in table_names
        },
    )
    assert_matches_named_sql(
        warehouse.model(FACT_MODEL).read(), landed_source, "organizations_daily_build"
    )
    assert_matches_named_sql(
        summary.where("model <> 'invoices'"), landed_source, "core_load_run"
    )


def test_first_load_from_part_files_serves_as_source_for_later_loads(
    spark, tmp_path, output, warehouse
):
    period = Period(date(2024, 1, 1), date(2024, 6, 30))
    parts_dir = tmp_path / "pieces"
    source = write_source(
        tmp_path, organizations=[make_organization(1, period.first_day)]
    )
    parts_dir.mkdir()

    def write_part_file(parent_ids: range) -> None:
        with (parts_dir / f"invoices_{parent_ids.start}.csv").open(
            "w", newline=""
        ) as part_file:
            # The second line is corrupted on purpose.
            part_file.write(f"{INVOICE_HEADER}\ncut,off\n")
            rows = (
                make_invoice(1, "paid", "2.50", parent_invoice_id=parent_id)
                for parent_id in parent_ids
            )
            csv.DictWriter(part_file, INVOICE_SCHEMA).writerows(rows)

    def get_closing_balance():
        return (
            warehouse.model(FACT_MODEL).read().agg(F.max_by(BALANCE, "dt")).first()[0]
        )

    write_part_file(range(20))
    write_part_file(range(20, 40))
    summary = first_load_from_files(
        spark, source, output, period, pieces=str(parts_dir)
    )
    assert values(summary.where("model = 'invoices'"), "row_count", "failures") == [
        (40, 2)
    ]
    assert get_closing_balance() == 100

    initial_fact_df = warehouse.model(FACT_MODEL).read()
    core_load_run(spark, output, output, period)
    assert count_model_versions(warehouse) == [2, 2, 2]
    assert values(warehouse.model(FACT_MODEL).read()) == values(initial_fact_df)

    write_part_file(range(40, 44))
    invoice_files_load(spark, source, output, str(parts_dir))
    assert frozen_mapping_extend(spark, output, output).where("added").count() == 4
    core_load_run(spark, output, output, period)
    assert get_closing_balance() == 110
