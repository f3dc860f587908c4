"""Graph reports on parent invoice links: invoice hierarchies and connected organizations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_where, sum_usd, with_amount_usd
from ledgerloom.models.statuses import IS_PAID
from ledgerloom.operators.graphs import connected_components, resolve_roots
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.storage.scratch import materialize


def find_invoice_roots(invoices: DataFrame) -> DataFrame:
    """Return each invoice's root and depth, flagging it as ``cyclic`` if its parent chain leads to a cycle.

    If an invoice's rows have conflicting parents, the smallest parent ID is used, ignoring self-references.
    """
    edges = (
        invoices.where("invoice_id IS NOT NULL")
        .groupBy(F.col("invoice_id").alias("node"))
        .agg(F.min(F.nullif("parent_invoice_id", "invoice_id")).alias("parent"))
    )
    return resolve_roots(edges).selectExpr(
        "node AS invoice_id",
        "root AS root_id",
        "CAST(depth AS INT) AS depth",
        "root IS NULL AS cyclic",
    )


def find_billing_groups(invoices: DataFrame) -> DataFrame:
    """Return each organization's connected component via shared parent invoices, with its size and total paid."""
    invoices = with_amount_usd(invoices.where("organization_id IS NOT NULL"))
    # Linking a parent's organizations to the one with the smallest ID gives the same components as linking all pairs.
    shared_parents = (
        invoices.groupBy("parent_invoice_id")
        .agg(
            F.min("organization_id").alias("smallest"),
            F.max("organization_id").alias("largest"),
        )
        .where("smallest < largest")
    )
    edges = skewed_lookup(invoices, shared_parents, "parent_invoice_id", how="inner")
    components = connected_components(
        edges.selectExpr("organization_id AS a", "smallest AS b")
    )
    members = materialize(
        invoices.groupBy("organization_id")
        .agg(sum_where("amount_usd", IS_PAID).alias("paid_usd"))
        .join(components, F.expr("organization_id = node"), "left")
        .selectExpr(
            "organization_id",
            "coalesce(component, organization_id) AS group_id",
            "paid_usd",
        ),
        "members",
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), sum_usd("paid_usd").alias("group_paid_usd")
    )
    return skewed_lookup(members, groups, "group_id").select(
        "organization_id", *groups.columns
    )
