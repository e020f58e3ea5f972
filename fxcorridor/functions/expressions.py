"""Column expressions shared by every report.

All of them are built from native Spark functions, so they stay inside
whole-stage code generation and never enter a Python worker. They are also
independent of ANSI mode and of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO processing time as the extracts carry it: a date, a space or "T", a
# wall-clock time with an optional fraction, and an optional zone offset that
# is ignored (the wall clock is kept).
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
)

# Creation time as the extracts carry it: exactly "YYYY-MM-DD HH:MM:SS".
CREATED_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# A well-formed currency code: three capital letters A-Z.
CURRENCY_CODE_PATTERN = r"^[A-Z]{3}\z"

# Status values a partner may legitimately report, in this exact spelling.
KNOWN_STATUSES = ("Success", "Failed", "Pending", "Reversed")

SUCCESS = "Success"

POS_INF = float("inf")
NEG_INF = float("-inf")


def _null_double() -> Column:
    return F.lit(None).cast("double")


def col_(c: Column | str) -> Column:
    """Accept a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """Parse ISO text to ``timestamp_ntz``; anything else becomes null.

    The zone offset is dropped rather than applied, so the wall clock of the
    text survives in any session time zone. Impossible dates such as
    ``0000-00-00`` or ``2026-02-30`` become null instead of raising.
    """
    c = col_(c)
    iso = F.concat_ws(
        " ",
        F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 1),
        F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 2),
    )
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_created_timestamp(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` creation text; anything else is null."""
    c = col_(c)
    return F.when(c.rlike(CREATED_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def nan_to_null(c: Column | str) -> Column:
    """Read NaN as a missing value, the way pandas aggregates treat it."""
    return F.nanvl(col_(c), _null_double())


def total(c: Column | str) -> Column:
    """Sum that skips nulls and NaN and is 0.0 when nothing is present."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))


def safe_div(a: Column | str, b: Column | str) -> Column:
    """Divide doubles: x/0 is signed infinity, 0/0 and NaN results are null.

    ANSI division raises on a zero divisor and ``try_divide`` would hide a
    zero rate as a missing one, so the zero case is spelled out. NaN counts as
    missing on either side.
    """
    a, b = nan_to_null(a), nan_to_null(b)
    return (
        F.when(b == 0, F.when(a > 0, F.lit(POS_INF)).when(a < 0, F.lit(NEG_INF)))
        .otherwise(nan_to_null(F.try_divide(a, b)))
    )


def is_finite_positive(c: Column | str) -> Column:
    """True for a present number strictly between 0 and infinity."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < F.lit(POS_INF))


def is_finite_nonzero(c: Column | str) -> Column:
    """True for a present, finite number other than zero."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (c != 0) & (F.abs(c) < F.lit(POS_INF))


def is_present(c: Column | str) -> Column:
    """True for a value that is neither null nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def is_currency_code(c: Column | str) -> Column:
    """True for exactly three capital letters; null input gives false."""
    return F.coalesce(col_(c).rlike(CURRENCY_CODE_PATTERN), F.lit(False))


def pair_label(base: Column | str, quote: Column | str) -> Column:
    """Render a corridor the way the saved reports print it: ``('USD', 'RWF')``."""
    return F.format_string("('%s', '%s')", col_(base), col_(quote))


def hour_start(ts: Column | str) -> Column:
    """Cut a wall-clock timestamp down to its whole hour, in any session time zone."""
    ts = minute_start(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts))


def minute_start(ts: Column | str) -> Column:
    """Cut a wall-clock timestamp down to its whole minute."""
    ts = col_(ts)
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts))


def second_start(ts: Column | str) -> Column:
    """Cut a wall-clock timestamp down to its whole second."""
    ts = col_(ts)
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts) - F.second(ts))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col_(d)).cast("date")
