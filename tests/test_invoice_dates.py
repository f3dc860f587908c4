"""Tests for the organization dimension and for generating and freezing synthetic invoice dates."""

from ledgerloom.models.queries import (
    frozen_mapping_extend,
    invoice_date_mapping_build,
    invoice_date_mapping_freeze,
    organization_dimension_build,
)
from ledgerloom.plain_sql import render_sql_statement
from tests.comparison import (
    assert_matches_named_sql,
    assert_matches_inline_sql,
    create_duckdb_connection,
    values,
)


def offsets(source, mapping_df) -> dict[int | None, int]:
    """Count parent invoices per day offset, using the key None for those with no creation date to offset from."""
    result = create_duckdb_connection(source, mapping=mapping_df).sql(
        f"""SELECT random_date - created_date_ts::DATE, (random_date IS NULL) = (created_date_ts IS NULL), count(*)
            FROM mapping AS m JOIN ({render_sql_statement("parent_origins")}) AS o
              ON m.parent_invoice_id IS NOT DISTINCT FROM o.parent_invoice_id
            GROUP BY ALL"""
    )
    assert all(nulls_match for _, nulls_match, _ in result.fetchall())
    return {offset: parent_count for offset, _, parent_count in result.fetchall()}


def test_dimension_retains_all_rows_across_rebuilds(spark, messy, tmp_path):
    for _ in range(2):
        dimension_df = organization_dimension_build(spark, messy, str(tmp_path))
    expected_sql = f"SELECT * EXCLUDE (created_day) FROM ({render_sql_statement('parsed_organizations')})"
    assert_matches_inline_sql(dimension_df.drop("load_date"), messy, expected_sql)
    ((load_date,),) = set(values(dimension_df, "load_date"))
    assert load_date is not None


def test_each_parent_invoice_is_mapped_once(spark, source):
    mapping_df = invoice_date_mapping_build(spark, source)
    assert_matches_inline_sql(
        mapping_df.select("parent_invoice_id"),
        source,
        "SELECT DISTINCT parent_invoice_id FROM invoices",
    )
    assert set(offsets(source, mapping_df)) <= {None, *range(2, 102)}


def test_offsets_are_uniformly_distributed_from_2_to_101_days(spark, large_sample):
    offset_counts = offsets(
        large_sample, invoice_date_mapping_build(spark, large_sample)
    )
    del offset_counts[None]
    assert set(offset_counts) == set(range(2, 102))
    assert (
        0.008
        < min(offset_counts.values()) / sum(offset_counts.values())
        < max(offset_counts.values()) / sum(offset_counts.values())
        < 0.012
    )


def test_mapping_is_deterministic_per_seed(spark, messy):
    first_rows, same_seed_rows, other_seed_rows = (
        values(invoice_date_mapping_build(spark, messy, seed=seed))
        for seed in (1, 1, 2)
    )
    assert first_rows == same_seed_rows != other_seed_rows


def test_second_freeze_leaves_dates_unchanged(spark, source):
    frozen_df = invoice_date_mapping_freeze(spark, source)
    initial_mapping_df = invoice_date_mapping_build(spark, source, seed=1)
    assert values(frozen_df, "parent_invoice_id", "first_date") == values(
        initial_mapping_df
    )
    assert values(frozen_df, "parent_invoice_id", "second_date") == values(
        initial_mapping_df
    )


def test_extend_adds_unmapped_parents_and_is_idempotent(spark, source, tmp_path):
    extended_df = frozen_mapping_extend(spark, source, str(tmp_path))
    existing_df = extended_df.where("NOT added").drop("added")
    added_df = extended_df.where("added")
    assert_matches_inline_sql(
        existing_df,
        source,
        "FROM map_invoice_dates WHERE parent_invoice_id IS NOT NULL",
    )
    assert_matches_named_sql(
        added_df.select("parent_invoice_id"), source, "unmapped_parents"
    )
    assert set(offsets(source, added_df)) <= {None, *range(2, 102)}
    assert values(
        frozen_mapping_extend(spark, source, str(tmp_path), seed=9)
    ) == values(extended_df)
