"""Find orders related by shared reference numbers and file links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.times import seconds_between
from feeledger.operators.components import connected_components
from feeledger.operators.joins import lookup
from feeledger.operators.register import aggregate_orders
from feeledger.operators.scans import nearest, scan
from feeledger.sources.scratch import materialize


def compute_receipt_to_shipment_time(ledger: DataFrame) -> DataFrame:
    """Compute each shipment's wait since the last prior receipt for its customer and reference."""
    key_cols = ["customer", "reference_number"]
    orders = aggregate_orders(
        ledger,
        [*key_cols, "ts"],
        F.expr("bool_or(department = 'Shipping') AS ships"),
        F.expr("bool_or(department = 'Receiving') AS receives"),
    ).dropna(subset=[*key_cols, "ts"])
    # An order can be both a shipment and a receipt. Shipments sort first on timestamp ties,
    # so only strictly earlier receipts match.
    movements = materialize(
        orders.selectExpr("*", "explode(array(false, true)) AS is_receipt")
        .filter("if(is_receipt, receives, ships)")
        .drop("ships", "receives")
    )
    return (
        scan(movements, ["ts", "is_receipt", "position"], by=key_cols)
        .before(
            receipt=nearest(F.expr("if(is_receipt, struct(work_order_id, ts), NULL)"))
        )
        .rows.filter("NOT is_receipt AND receipt IS NOT NULL")
        .select(
            F.col("work_order_id").alias("shipment_id"),
            F.col("receipt.work_order_id").alias("receipt_id"),
            *key_cols,
            seconds_between(F.col("receipt.ts"), F.col("ts")).alias("wait_seconds"),
        )
    )


def find_linked_order_groups(ledger: DataFrame) -> DataFrame:
    """Group each customer's orders into connected components by reference number and file link.

    Orders that share a reference are first merged into one node, identified by their minimum
    position. Only file links that span multiple nodes become edges, which keeps the graph small.
    """
    orders = materialize(
        aggregate_orders(ledger, ["customer", "reference_number", "file_link"])
    )
    nodes = materialize(
        _with_group_min(orders, "reference_number", "position").selectExpr(
            "work_order_id",
            "position",
            "customer",
            "file_link",
            "nvl(lowest, position) AS node",
        )
    )
    edges = _with_group_min(nodes.filter("file_link <> ''"), "file_link", "node")
    roots = connected_components(edges.filter("lowest < node").select("node", "lowest"))
    members = lookup(nodes, roots, ["node"], "left").selectExpr(
        "work_order_id", "position", "nvl(root, node) AS root"
    )
    groups = members.groupBy("root").agg(
        F.min_by("work_order_id", "position").alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return lookup(members, groups, ["root"]).select(
        "work_order_id", "group_id", "group_size"
    )


def _with_group_min(orders: DataFrame, link_col: str, value_col: str) -> DataFrame:
    """Add ``lowest``, the minimum of ``value_col`` per customer and ``link_col``.

    The column is null unless the group has more than one distinct value.
    """
    group_minimums = (
        orders.filter(f"customer IS NOT NULL AND {link_col} <> ''")
        .groupBy("customer", link_col)
        .agg(F.min(value_col).alias("lowest"), F.max(value_col).alias("highest"))
        .filter("lowest < highest")
        .drop("highest")
    )
    return lookup(orders, group_minimums, ["customer", link_col], "left")
