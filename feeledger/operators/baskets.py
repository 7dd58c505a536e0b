"""Operators for baskets: an order's fee lines, stored as one array per department."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import DEPARTMENTS

BASKET_COLUMNS = {
    department: f"{department.lower()}_fees" for department in DEPARTMENTS
}


def tag_department(lines: DataFrame, department: str) -> DataFrame:
    """Add a constant ``department`` column to one department's fee lines."""
    return lines.withColumn("department", F.lit(department))


def union_baskets(
    receiving: DataFrame, shipping: DataFrame, crossdock: DataFrame
) -> DataFrame:
    """Union the three department feeds into one table of fee lines, keeping duplicates."""
    first, second, third = map(
        tag_department, (receiving, shipping, crossdock), DEPARTMENTS
    )
    return first.unionByName(second).unionByName(third)


def explode_department_lines(basket_orders: DataFrame, department: str) -> DataFrame:
    """Explode one department's lines into rows, with the 1-based array index as ``add_seq``."""
    lines = F.posexplode(BASKET_COLUMNS[department]).alias("place", "line")
    return basket_orders.select("submission_id", lines).selectExpr(
        "submission_id", "place + 1L AS add_seq", "line.fee_type", "line.quantity"
    )


def unnest_baskets(basket_orders: DataFrame) -> DataFrame:
    """Explode all baskets into lines with a department and ``line_no``, repeating other columns."""
    arrays = [F.coalesce(name, F.array()) for name in BASKET_COLUMNS.values()]
    departments = [
        F.array_repeat(F.lit(d), F.size(fees)) for d, fees in zip(DEPARTMENTS, arrays)
    ]
    tagged = F.arrays_zip(
        F.concat(*departments).alias("department"), F.concat(*arrays).alias("fee")
    )
    return (
        basket_orders.select("*", F.posexplode(tagged).alias("place", "line"))
        .selectExpr("*", "place + 1L AS line_no", "line.department", "line.fee.*")
        .drop("place", "line", *BASKET_COLUMNS.values())
    )


def basket_contents(fee_lines: DataFrame) -> DataFrame:
    """Count and serialize each order's distinct lines per department, in entry order."""
    sorted_lines = F.sort_array(
        F.collect_set(F.struct("add_seq", "fee_type", "quantity"))
    )
    return (
        fee_lines.groupBy("submission_id", "department")
        .agg(sorted_lines.alias("lines"))
        .select(
            "submission_id",
            "department",
            F.size("lines").cast("long").alias("line_count"),
            serialize_basket("lines", "fee_type", "quantity").alias("basket"),
        )
    )


def serialize_basket(lines: str, *fields: str) -> Column:
    """Serialize an array of lines as newline-separated, pipe-delimited text; nulls become ''."""
    field_exprs = ", ".join(f"coalesce(string(line.{field}), '')" for field in fields)
    return F.array_join(
        F.expr(f"transform({lines}, line -> concat_ws('|', {field_exprs}))"), "\n"
    )
