"""Tests that excluding organizations from a stored fact table matches an anti join without shuffling inactive days."""

from ledgerloom.models.books import Ledger
from ledgerloom.models.daily_fact import daily_fact, exclude_organizations_from_fact
from ledgerloom.period import Period
from ledgerloom.storage.scratch import materialize
from tests.comparison import assert_same_rows


def test_inactive_days_are_preserved_without_being_shuffled(
    spark, messy, request, task_metrics
):
    ledger = Ledger(spark, messy)
    join_key = "organization_id"
    results = []
    fact_df = materialize(daily_fact(ledger.dimension, ledger.dated), "fact")
    excluded_ids_df = spark.range(-30, 30, 4).toDF(join_key)
    expected = (
        fact_df.dropna(subset=join_key)
        .join(excluded_ids_df, join_key, "anti")
        .select(*fact_df.columns)
        .toArrow()
    )
    assert_same_rows(
        exclude_organizations_from_fact(fact_df, excluded_ids_df, Period()).toArrow(),
        expected,
    )

    request.getfixturevalue("as_if_large")
    tasks = task_metrics(
        lambda: results.append(
            exclude_organizations_from_fact(
                fact_df, excluded_ids_df, Period()
            ).toArrow()
        )
    )
    assert_same_rows(results[0], expected)
    assert (
        0
        < sum(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < expected.num_rows / 4
    )
