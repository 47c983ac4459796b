"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside generated code."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadline.context import DAY_US

# Body-part keywords for the injury flags, matched as case-insensitive substrings.
MUSCULAR_TERMS = ["muscle", "hamstring", "adductor", "calf", "thigh", "strain"]
ACL_TERMS = ["acl", "ligament", "cruciate"]
ANKLE_TERMS = ["ankle"]

# Playing positions in display order; UNK stands for an unknown position.
POSITIONS = ["GK", "CB", "RB", "LB", "CM", "AM", "RW", "LW", "ST"]
POSITION_DOMAIN = POSITIONS + ["UNK"]

# Severity bands on days missed, right-closed: (lower, upper] and ordinal.
SEVERITY_BANDS = [
    ("Minor", 0, 7, 1),
    ("Moderate", 7, 21, 2),
    ("Significant", 21, 60, 3),
    ("Severe", 60, 300, 4),
]

# Log levels and pipeline layers known to the job log.
LOG_LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]
LOG_LAYERS = ["ingestion", "bronze", "silver", "enriched", "gold", "feature_store", "ml", "app"]

# Fixture versions from oldest to newest meaning; a later status wins a tie on updated_at.
FIXTURE_STATUS_ORDER = ["scheduled", "rescheduled", "played"]

SEASON_PATTERN = r"^\d{4}-\d{2}$"


def c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def contains_any(col: str | Column, terms: list[str]) -> Column:
    """1 when the lower-cased text contains any term, else 0 (NULL gives 0)."""
    pattern = "|".join(re.escape(t) for t in terms)
    return F.coalesce(F.lower(c(col)).rlike(pattern), F.lit(False)).cast("int")


def injury_flags(col: str | Column = "injury_type") -> dict[str, Column]:
    return {
        "is_muscular": contains_any(col, MUSCULAR_TERMS),
        "is_acl": contains_any(col, ACL_TERMS),
        "is_ankle": contains_any(col, ANKLE_TERMS),
    }


def congestion_tier(index: str | Column) -> Column:
    """Ordinal congestion tier from the mean rest gap in days; tier 4 is most congested."""
    x = c(index)
    return (
        F.when(x <= 3, 4).when(x <= 4, 3).when(x <= 6, 2).otherwise(1).cast("int")
    )


def micros(ts: str | Column) -> Column:
    return F.unix_micros(c(ts))


def from_micros(us: str | Column) -> Column:
    return F.timestamp_micros(c(us))


def season_label(ts: str | Column) -> Column:
    """Season starting on 1 August at or before ``ts``, written like '2021-22'."""
    t = c(ts)
    start = F.year(t) - F.when(F.month(t) < 8, 1).otherwise(0)
    return F.format_string("%d-%02d", start, (start + 1) % 100)


def season_start(ts: str | Column) -> Column:
    t = c(ts)
    start = F.year(t) - F.when(F.month(t) < 8, 1).otherwise(0)
    return F.make_date(start, F.lit(8), F.lit(1))


def status_rank(col: str | Column = "status") -> Column:
    """Position of a fixture status in the version order; unknown statuses rank lowest."""
    return F.coalesce(
        F.array_position(F.array(*[F.lit(s) for s in FIXTURE_STATUS_ORDER]), c(col)).cast("int"),
        F.lit(0),
    )


def whole_days(later_us: Column, earlier_us: Column) -> Column:
    """Elapsed whole days between two microsecond instants, floored."""
    return F.floor((later_us - earlier_us) / F.lit(DAY_US))


def utc_date(ts: str | Column) -> Column:
    return F.to_date(c(ts))


def share(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def strip_ws(col: str | Column) -> Column:
    """Remove surrounding white space of any kind (F.trim only removes spaces)."""
    return F.regexp_replace(c(col), r"(?U)^\s+|\s+$", "")


def last_word(col: str | Column) -> Column:
    """Last white-space-separated word, NULL for NULL or blank text."""
    words = F.split(strip_ws(col), r"(?U)\s+")
    return F.when(F.length(strip_ws(col)) > 0, F.element_at(words, -1))
