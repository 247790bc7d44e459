"""Printed names and address lines, as the documents show them.

One NULL part makes the whole label NULL, so these use ``concat`` (not ``concat_ws``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first, last) -> Column:
    """'first last'; NULL when either part is NULL."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def street_line(address1="address1", address2="address2") -> Column:
    """address1, plus ' #unit' when address2 is not NULL or spaces only; NULL without address1."""
    a1 = F.col(address1)
    a2 = F.col(address2)
    has_unit = a2.isNotNull() & (F.trim(a2) != "")
    return F.when(has_unit, F.concat(a1, F.lit(" #"), a2)).otherwise(a1)


def city_line(city="city", state="state", zip_code="zip") -> Column:
    """'city, state' then three spaces and the five-digit zip; NULL when any part is NULL."""
    return F.concat(
        F.col(city), F.lit(", "), F.col(state), F.lit("   "),
        F.lpad(F.col(zip_code).cast("string"), 5, "0"),
    )


def buyer_entry(customer_id="customer_id", first="firstName", last="lastName") -> Column:
    """'id first last' entry of the product-buyers view; NULL when a name part is NULL."""
    return F.concat(F.col(customer_id).cast("string"), F.lit(" "), F.col(first), F.lit(" "),
                    F.col(last))


def order_month(c="datePlaced") -> Column:
    """Year-month label of a date, 'yyyy-MM'."""
    return F.date_format(F.col(c), "yyyy-MM")
