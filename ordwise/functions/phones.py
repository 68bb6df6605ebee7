"""Phone normalisation rules.

Three rules are in use. The frame rule strips white space, deletes spaces
and hyphens, drops one leading plus sign and then every leading zero. The
warehouse rule also keeps only the last ten characters, which removes a
country code. The notebook rule is the frame rule with blank input as NULL.
The warehouse rule is not idempotent (a cut can expose a new leading zero),
so it is applied exactly once, to the raw value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordwise.functions.text import BLANK_PATTERN, trim_ws


def phone_normalize(c: Column) -> Column:
    """Frame rule. NULL stays NULL; blanks and zeros give ''."""
    squeezed = F.translate(trim_ws(c), " -", "")
    return F.regexp_replace(squeezed, r"^\+?0*", "")


def phone_last10(c: Column) -> Column:
    """Warehouse rule: the frame rule, then the last ten characters."""
    return F.substring(phone_normalize(c), -10, 10)


def phone_blank_null(c: Column) -> Column:
    """Notebook rule: NULL, empty or all-blank gives NULL, else the frame rule."""
    return F.when(c.isNull() | c.rlike(BLANK_PATTERN), F.lit(None)).otherwise(
        phone_normalize(c)
    )
