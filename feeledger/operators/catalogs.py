"""Reference data for the form's pick lists: valid customers and each department's fees.

Codes and labels are opaque and matched exactly. Catalog joins use no hint: Spark broadcasts a
catalog smaller than ``spark.sql.autoBroadcastJoinThreshold`` and uses a shuffle join otherwise.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.fees import FEE_KEY


@dataclass(frozen=True)
class Catalogs:
    """The raw customer and fee catalogs, including duplicate entries."""

    customers: DataFrame
    fees: DataFrame

    @cached_property
    def default_customer(self) -> str | None:
        """The customer preselected in a new session."""
        return default_customer(self.customers)


def default_customer(customers: DataFrame) -> str | None:
    """Return the first customer in the list, which the form selects by default."""
    first_row = customers.orderBy("list_pos").select("customer").first()
    return first_row.customer if first_row else None


def distinct_valid_customers(customers: DataFrame) -> DataFrame:
    """Return the distinct valid customers."""
    return customers.select("customer").distinct()


def distinct_valid_fees(fees: DataFrame) -> DataFrame:
    """Return the distinct valid (department, fee_type) pairs."""
    return fees.select(*FEE_KEY).distinct()


def pick_lists(catalogs: Catalogs) -> DataFrame:
    """Build deduplicated pick lists of customers, each department's fees and all fees combined.

    ``list_rank`` is an entry's position on the form and ``department_count`` is the number of
    departments that allow a fee.
    """
    fees = catalogs.fees.select(
        F.col("department").alias("list_name"),
        F.col("fee_type").alias("entry"),
        "list_pos",
    )
    customers = catalogs.customers.select(
        F.lit("customers").alias("list_name"),
        F.col("customer").alias("entry"),
        "list_pos",
    )
    all_fees = fees.groupBy("entry").agg(
        F.count_distinct("list_name").alias("department_count")
    )
    return (
        _rank_entries(fees)
        .join(all_fees, "entry")
        .unionByName(_rank_entries(customers), allowMissingColumns=True)
        .unionByName(
            all_fees.withColumn("list_name", F.lit("all_fees")),
            allowMissingColumns=True,
        )
        .select("list_name", "entry", "list_rank", "department_count")
    )


def _rank_entries(entries: DataFrame) -> DataFrame:
    window = Window.partitionBy("list_name").orderBy("list_pos")
    return (
        entries.groupBy("list_name", "entry")
        .agg(F.min("list_pos").alias("list_pos"))
        .select(
            "list_name",
            "entry",
            F.row_number().over(window).cast("long").alias("list_rank"),
        )
    )
