"""Column expressions for posting fields: location, salary, dates and paths.

Salary arithmetic runs in decimals, not doubles, so that "rounded half-up to
two places" means exactly that: 1.005 rounds to 1.01 and a midpoint such as
40.175 is not at the mercy of binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_SEPARATOR = " - "

# Working precision for salary amounts: exact to 6 places, up to 10^32.
_AMOUNT = "decimal(38,18)"
# Stored precision of a rounded midpoint; sums of billions of them still fit.
_MIDPOINT = "decimal(20,2)"


def compose_location(city: Column, state: Column, country: Column) -> Column:
    """Parts joined by ' - ', leaving out null and '' parts; '' if none remain.

    A part made only of spaces is kept; nothing is trimmed.
    """
    return F.concat_ws(
        PART_SEPARATOR,
        F.nullif(city, F.lit("")),
        F.nullif(state, F.lit("")),
        F.nullif(country, F.lit("")),
    )


def money(c: Column) -> Column:
    """A pay amount rounded half-up to 2 decimals, as a decimal."""
    return F.round(c.try_cast(_AMOUNT), 2)


def amount_text(c: Column) -> Column:
    """Plain decimal text of an amount rounded to 2 places.

    No exponent, no trailing zeros, no trailing point: 90000.0 gives '90000',
    40.5 gives '40.5', 26.756 gives '26.76', 1e7 gives '10000000'.
    """
    text = money(c).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def compose_salary(low: Column, high: Column) -> Column:
    """'<min> - <max>' with each missing bound written as 'None'."""
    return F.concat_ws(
        PART_SEPARATOR,
        F.coalesce(amount_text(low), F.lit("None")),
        F.coalesce(amount_text(high), F.lit("None")),
    )


def split_parts(text: Column) -> Column:
    """Split composed text on ' - ', keeping empty parts."""
    return F.split(text, PART_SEPARATOR, -1)


def part(text: Column, index: int) -> Column:
    """The ``index``-th ' - ' part (0-based); null when absent."""
    return F.get(split_parts(text), index)


def parse_salary(salary: Column) -> tuple[Column, Column]:
    """Numeric (min, max) from salary text; non-numbers such as 'None' give null."""
    return (part(salary, 0).try_cast("double"), part(salary, 1).try_cast("double"))


def midpoint_decimal(low: Column, high: Column) -> Column:
    """round((round(low, 2) + round(high, 2)) / 2, 2) half-up, as a decimal.

    Null when either bound is null.  Pay period and currency are ignored.
    """
    return F.round((money(low) + money(high)) / 2, 2).try_cast(_MIDPOINT)


def salary_midpoint(low: Column, high: Column) -> Column:
    """The two-decimal midpoint of a pay range as a double."""
    return midpoint_decimal(low, high).cast("double")


def mean_money(midpoints: Column) -> Column:
    """Aggregate: mean of decimal midpoints rounded half-up to 2 places."""
    return F.round(F.avg(midpoints), 2).cast("double")


def parse_location(location: Column) -> tuple[Column, Column]:
    """(city, state) by position in composed location text.

    Missing parts shift left, so 'CA - US' gives city 'CA' and state 'US'.
    This matches how the dashboard reads location text; use the raw columns
    for true city and state values.
    """
    return (part(location, 0), part(location, 1))


def landing_key(run_date: Column, search_title: Column) -> Column:
    """Legacy landing file key '<YYYY-MM-DD>/<title without spaces>.json'."""
    return F.concat(
        F.date_format(run_date, "yyyy-MM-dd"),
        F.lit("/"),
        F.replace(search_title, F.lit(" "), F.lit("")),
        F.lit(".json"),
    )


def valid_date_prefix(text: Column) -> Column:
    """The date in the first 10 characters of ``text`` if they are YYYY-MM-DD."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


_URI = r"^([^:/]+)://([^/]+)/(.*)$"


def parse_object_uri(uri: Column) -> dict[str, Column]:
    """Split '<scheme>://<bucket>/<path>' into parts; a non-matching URI gives nulls."""
    matches = uri.rlike(_URI)
    prefix = F.when(matches, F.regexp_extract(uri, _URI, 3))
    first_segment = F.regexp_extract(prefix, r"^([^/]*)", 1)
    page = F.regexp_extract(prefix, r"(?:^|/)output-([0-9]+)-to-\1\.json$", 1)
    return {
        "scheme": F.when(matches, F.regexp_extract(uri, _URI, 1)),
        "bucket": F.when(matches, F.regexp_extract(uri, _URI, 2)),
        "prefix": prefix,
        "folder": F.when(matches, uri.endswith("/")),
        "uri_resume_id": F.when(first_segment.rlike("^[0-9]+$"), first_segment.try_cast("bigint")),
        "uri_page": F.when(page != "", page.try_cast("int")),
    }
