"""Business rules for work order departments, carrier types and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Departments, in the sort order used to store a work order's lines.
DEPARTMENTS = ("Receiving", "Shipping", "Crossdock")

# Carrier types: small parcel (the form's default) and less-than-truckload freight.
PARCEL = "SPD"
FREIGHT = "LTL"

# Composite key, because the same fee type can appear in several departments.
FEE_KEY = ["department", "fee_type"]


def department_rank(department: Column) -> Column:
    """Return the department's 1-based sort rank. Unknown and null departments tie for last."""
    cases = [
        F.when(department == name, rank)
        for rank, name in enumerate(DEPARTMENTS, start=1)
    ]
    return F.coalesce(*cases, F.lit(len(DEPARTMENTS) + 1))


def is_valid_carrier(carrier_type: Column) -> Column:
    """Return true if the carrier type is exactly SPD or LTL; false for null."""
    return carrier_type.isNotNull() & carrier_type.isin(PARCEL, FREIGHT)


def is_valid_quantity(quantity: Column) -> Column:
    """Return true if the quantity is at least 1; false for null."""
    return quantity.isNotNull() & (quantity >= 1)


def total_quantity(quantity: Column | str = "quantity") -> Column:
    """Return the aggregate sum of non-null quantities, or 0 if there are none."""
    return F.coalesce(F.sum(quantity), F.lit(0))
