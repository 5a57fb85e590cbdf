"""Text rules for scraped procurement pages: URLs, percentages, ids and blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE_SPACE = r"^\s+|\s+$"


def strip(c: Column) -> Column:
    """Removes surrounding white space of any kind (not only spaces)."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """NULL for empty or white-space-only text, else the text."""
    return F.when(strip(c) != "", c)


def resolve_url(href: Column, origin: str) -> Column:
    """A link starting with '/' gets the site origin; NULL or '' gives NULL; anything
    else is kept as is."""
    return (
        F.when(href.isNull() | (href == ""), F.lit(None).cast("string"))
        .when(href.startswith("/"), F.concat(F.lit(origin), href))
        .otherwise(href)
    )


def clean_percent(raw: Column) -> Column:
    """Keeps digits and dots, parses, keeps 0-100 and renders with at least one
    fractional digit ('25.0', '5.5'); anything else gives NULL."""
    digits = F.regexp_replace(raw, r"[^0-9.]", "")
    value = digits.try_cast("double")
    plain = F.regexp_replace(digits.try_cast("decimal(38,30)").cast("string"), r"(\.\d+?)0+$", "$1")
    text = value.cast("string")
    return F.when(value.between(0, 100), F.when(text.contains("E"), plain).otherwise(text))


def alternate_id(title: Column) -> Column:
    """First run of 2-4 digits, '-', then capitals or digits (case-sensitive)."""
    return F.nullif(F.regexp_extract(title, r"(\d{2,4}-[A-Z0-9]+)", 1), F.lit(""))


def bmp_code(text: Column) -> Column:
    """The code after the first 'BMP' (any case), '#' and white space in any order."""
    return F.nullif(F.regexp_extract(text, r"(?i)BMP[#\s]*([A-Za-z0-9]+)", 1), F.lit(""))


def strip_prefix(c: Column, prefix: str) -> Column:
    """Removes a leading label and the white space after it."""
    return F.when(c.startswith(prefix), strip(F.substring(c, len(prefix) + 1, 1 << 30))).otherwise(c)
