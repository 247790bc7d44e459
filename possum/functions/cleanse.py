"""Cleansing rules for the all-text staging feeds, as built-in column expressions.

Every function takes and returns a ``Column`` so that the rules stay inside whole-stage
codegen; nothing here runs Python per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a feed uses for "no value", besides NULL, '' and spaces only.
NULL_MARKERS = ("\\N", "NULL")
# Zero dates that mean "unknown" in the date columns.
DATE_SENTINELS = ("0000-00-00", "00/00/0000")

# Patterns end in \\z: a closing $ would also accept a final line break.
DIGITS = r"^[0-9]+\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Accepted birthdate shapes: month/day/year and year-month-day.
BIRTHDATE_US = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
BIRTHDATE_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Accepted order-date shapes, matched against the untrimmed value, with their parse formats.
ORDER_DATE_SHAPES = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "M/d/yyyy HH:mm:ss"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
)

# Largest absolute price a two-place, six-digit decimal holds is 9999.99.


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for NULL, '', spaces only, or the null markers (after trimming spaces)."""
    c = _col(c)
    return c.isNull() | F.trim(c).isin("", *NULL_MARKERS)


def clean_text(c) -> Column:
    """Trimmed text; blank becomes NULL. Case and accents are kept."""
    c = _col(c)
    return F.when(~is_blank(c), F.trim(c))


def clean_id(c) -> Column:
    """Trimmed, all-digit text as a non-negative bigint, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def clean_zip(c) -> Column:
    """Postal code: trimmed, left-padded with '0' and cut to five characters, as an int.

    ``'560'`` and ``'00560-1234'`` both give 560; blank or non-numeric codes give NULL.
    """
    c = _col(c)
    padded = F.lpad(F.trim(c), 5, "0")
    return F.when(~is_blank(c) & padded.rlike(r"^[0-9]{5}\z"), padded.try_cast("int"))


def _is_sentinel(c: Column) -> Column:
    return F.trim(c).isin(*DATE_SENTINELS)


def _calendar(d: Column) -> Column:
    """The date when it is a real calendar date (year 1 or later), else NULL."""
    return F.when(d >= F.lit("0001-01-01").cast("date"), d)


def clean_birthdate(c) -> Column:
    """Birthdate from trimmed text: M/D/YYYY or YYYY-M-D, a real calendar date, else NULL."""
    c = _col(c)
    t = F.trim(c)
    return _calendar(
        F.when(is_blank(c) | _is_sentinel(c), F.lit(None).cast("date"))
        .when(t.rlike(BIRTHDATE_US), F.try_to_date(t, "M/d/yyyy"))
        .when(t.rlike(BIRTHDATE_ISO), F.try_to_date(t, "yyyy-M-d"))
    )


def clean_order_date(c) -> Column:
    """Order date from one of four exact shapes of the untrimmed value, time of day dropped."""
    c = _col(c)
    expr = F.when(is_blank(c) | _is_sentinel(c), F.lit(None).cast("date"))
    for pattern, fmt in ORDER_DATE_SHAPES:
        expr = expr.when(c.rlike(pattern), F.to_date(F.try_to_timestamp(c, F.lit(fmt))))
    return _calendar(expr)


def price_text(c) -> Column:
    """Money text with every '$', ',' and space removed."""
    return F.translate(_col(c), "$, ", "")


def price_out_of_range(c) -> Column:
    """Whether the money text is a number that is negative or has a value of 10000 or more.

    Judged by its digits, so that numbers too long for any decimal type count too.
    """
    t = price_text(c)
    return t.rlike(SIGNED_DECIMAL) & (t.rlike("^-.*[1-9]") | t.rlike("^[+-]?0*[1-9][0-9]{4}"))


def clean_price(c) -> Column:
    """Two-place price, rounded half up; NULL when blank, not a number or 10000 and above."""
    c = _col(c)
    t = price_text(c)
    return F.when(~is_blank(c) & t.rlike(SIGNED_DECIMAL), t.try_cast("decimal(6,2)"))


def clean_stock(c) -> Column:
    """Signed integer stock count; NULL when blank or not an integer."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("int"))
