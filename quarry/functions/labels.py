"""Human-readable labels for alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_label(days: Column) -> Column:
    """``Nd`` under 30 days, ``Nmo`` (whole 30-day months) under 365, else ``Ny``;
    zero or NULL age is ``Unknown``."""
    return (
        F.when(days.isNull() | (days == 0), F.lit("Unknown"))
        .when(days < 30, F.concat(days.cast("string"), F.lit("d")))
        .when(days < 365, F.concat(F.floor(days / 30).cast("string"), F.lit("mo")))
        .otherwise(F.concat(F.floor(days / 365).cast("string"), F.lit("y")))
    )


def risk_label(score: Column) -> Column:
    """Risk grade of a 0-100 safety score; zero or NULL is ``Unknown``."""
    return (
        F.when(score.isNull() | (score == 0), F.lit("Unknown"))
        .when(score >= 80, F.lit("Excellent"))
        .when(score >= 70, F.lit("Good"))
        .when(score >= 50, F.lit("Fair"))
        .otherwise(F.lit("Poor"))
    )


def title_words(text: Column) -> Column:
    """``most_unique_buyers`` -> ``Most Unique Buyers``."""
    return F.initcap(F.regexp_replace(text, "_", " "))
