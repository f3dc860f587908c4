"""Resumable load runs. Restarting a run with the same id skips the tasks that already completed."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from enum import StrEnum
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.alerts.notices import build_load_notifications
from ledgerloom.models.dictionary import with_column_comments
from ledgerloom.period import Period
from ledgerloom.quality.checks import summarize_check_failures, run_checks
from ledgerloom.quality.suite import CHECKS, find_failing_rows
from ledgerloom.storage.folders import Folder
from ledgerloom.storage.tables import VersionedTable, Version
from ledgerloom.storage.warehouse import MODELS, Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS = "check_results"
CHECK_FAILURES = "check_failures"
LOAD_ALERTS = "load_alerts"


class RunKind(StrEnum):
    """The run type: ``LOAD`` writes models and alerts, ``TRIAL`` is a dry run, and ``REVIEW`` checks stored models.

    Runs of different kinds are tracked separately, even if they share a run id.
    """

    LOAD = "load"
    TRIAL = "trial"
    REVIEW = "review"


@dataclass(frozen=True)
class Workflow:
    """Orchestrator details included in alerts: the DAG that triggered the run and its log URL."""

    dag_id: str = "load_core"
    log_url: str | None = None


@dataclass(frozen=True)
class Run:
    """A pipeline run. Task completion is inferred from committed output, so there is no separate state to keep in sync."""

    warehouse: Warehouse
    run_id: str
    kind: RunKind
    attempt: int
    period: Period
    workflow: Workflow

    @classmethod
    def start(
        cls,
        warehouse: Warehouse,
        run_id: str | None = None,
        period: Period | None = None,
        kind: RunKind = RunKind.LOAD,
        workflow: Workflow = Workflow(),
        **settings: str | int | bool,
    ) -> "Run":
        """Record a new attempt of ``run_id``, generating an id if none is given; ``attempt`` starts at 1.

        A run keeps the period of its first attempt, which by default ends on that attempt's run date. A retry with a
        different period or ``settings`` is rejected, because it would reuse tables built with the original ones.
        """
        now = datetime.now(UTC)
        run_id = run_id or f"{now:%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        attempts_folder = _get_run_attempts_folder(warehouse, run_id, kind)
        previous_attempts = [name for (name,) in attempts_folder.find("start-*.json")]
        original_settings = (
            attempts_folder.read_json(previous_attempts[0])["settings"]
            if previous_attempts
            else {}
        )
        period = period or Period(
            *map(date.fromisoformat, original_settings.get("period", ()))
        )
        requested_settings = settings | {
            "period": [str(period.first_day), str(period.last_day)]
        }
        if previous_attempts and requested_settings != original_settings:
            raise ValueError(
                f"run {run_id} began with {original_settings} and can't go on with {requested_settings}; give a new run id"
            )
        attempt = len(previous_attempts) + 1
        record = {
            "run_id": run_id,
            "started_at": now.isoformat(),
            "settings": requested_settings,
        }
        attempts_folder.write_json(f"start-{attempt}-{uuid4().hex[:8]}.json", record)
        log.info("run %s: attempt %d", run_id, attempt)
        return cls(warehouse, run_id, kind, attempt, period, workflow)

    def build(
        self, model: str, rows: Callable[[], DataFrame], **notes: object
    ) -> Version:
        """Overwrite the model with ``rows()`` unless a previous attempt already did, and return the stored version."""
        if self.attempt > 1 and (version := self.version_of(model)):
            log.info("run %s: keeping %s", self.run_id, model)
            return version
        log.info("run %s: building %s", self.run_id, model)
        table = self.warehouse.model(model)
        table.replace(
            with_column_comments(rows()),
            run_id=self.run_id,
            attempt=self.attempt,
            **notes,
        )
        return table.current()

    def check(self, model: str, version: Version) -> None:
        """Persist the model's check results, plus an alert if an alerting check failed. Each is written once per run."""
        results_version = self._store_results(
            model, lambda: run_checks(version.read(), CHECKS[model])
        )
        if alerting_checks := [check for check in CHECKS[model] if check.alerts]:
            query_exprs = (
                F.when(F.col("check_name") == check.name, check.query(version.sql_name))
                for check in alerting_checks
            )
            alert_columns = {
                "dag_id": F.lit(self.workflow.dag_id),
                "task_id": F.lit(f"test.{model}"),
                "ended_at": _utc_timestamp_literal(results_version.finished_at),
                "log_url": F.lit(self.workflow.log_url).cast("string"),
                "failures_query": F.coalesce(*query_exprs),
            }
            self._record(LOAD_ALERTS, model).create(
                build_load_notifications(
                    results_version.read().withColumns(alert_columns)
                )
            )

    def build_and_check(
        self, model: str, rows: Callable[[], DataFrame], **notes: object
    ) -> None:
        self.check(model, self.build(model, rows, **notes))

    def try_out(self, model: str, rows: DataFrame) -> None:
        """Run the model's checks on ``rows`` and persist the results without writing the model."""
        self._store_results(model, lambda: run_checks(rows, CHECKS[model]))

    def review(self, model: str, version: Version) -> None:
        """Persist the failing rows and failure counts for a stored model version."""
        df = version.read()
        failures_table = self._record(CHECK_FAILURES, model)
        if not failures_table.exists():
            failures_table.replace(
                find_failing_rows(model, df).withColumn("run_id", F.lit(self.run_id))
            )
        self._store_results(
            model,
            lambda: summarize_check_failures(df, CHECKS[model], failures_table.read()),
        )

    def version_of(self, model: str) -> Version | None:
        """Return the version of the model written by this run, or None if there isn't one."""
        newest_first = reversed(self.warehouse.model(model).versions())
        return next(
            (
                version
                for version in newest_first
                if version.notes.get("run_id") == self.run_id
            ),
            None,
        )

    def stored(self, audit_table: str, models: Iterable[str] = MODELS) -> DataFrame:
        """Read the rows this run wrote to an audit table for the given ``models``."""
        tables = (self._record(audit_table, model) for model in models)
        return Version.read(*(table.current() for table in tables if table.exists()))

    def summary(self) -> DataFrame:
        """Return one row per checked model, with its row, check and failure counts and whether it raised an alert."""
        return (
            self.stored(CHECK_RESULTS)
            .groupBy("model")
            .agg(
                F.max("rows_checked").alias("row_count"),
                F.count("*").cast("int").alias("checks_run"),
                F.sum("failures").alias("failures"),
                F.bool_or(F.col("alerts") & ~F.col("passed")).alias("alerted"),
            )
        )

    def _store_results(
        self, model: str, compute_results: Callable[[], DataFrame]
    ) -> Version:
        table = self._record(CHECK_RESULTS, model)
        if not table.exists():
            log.info("run %s: checking %s", self.run_id, model)
            audit_columns = {
                "run_id": F.lit(self.run_id),
                "kind": F.lit(self.kind.value),
                "model": F.lit(model),
                "started_at": _utc_timestamp_literal(datetime.now(UTC)),
            }
            table.replace(compute_results().withColumns(audit_columns))
        return table.current()

    def _record(self, audit_table: str, model: str) -> VersionedTable:
        return self.warehouse.audit(audit_table).entry(
            f"{self.run_id}.{model}.{self.kind}"
        )


def load_settings(warehouse: Warehouse, run_id: str) -> dict:
    """Return the ``period`` and other settings a load was started with, or an empty dict if the run is unknown."""
    attempts_folder = _get_run_attempts_folder(warehouse, run_id, RunKind.LOAD)
    return next(
        (
            attempts_folder.read_json(name)["settings"]
            for (name,) in attempts_folder.find("start-*.json")
        ),
        {},
    )


def _get_run_attempts_folder(
    warehouse: Warehouse, run_id: str, kind: RunKind
) -> Folder:
    return warehouse.runs / f"{kind}-{quote(run_id, safe='')}"


def _utc_timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
