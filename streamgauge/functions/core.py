"""Rounding, time-window, daypart and follower-count expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daypart labels by six-hour block of the day: dawn (0-5), morning (6-11),
# afternoon (12-17) and evening (18-23).
DAYPART_LABELS = ("새벽", "오전", "오후", "저녁")


def r2(x: Column) -> Column:
    """Round to two places, half to even, the way a scaled float round does.

    ``rint(x * 100) / 100`` reproduces "scale, round half to even, unscale" on
    doubles exactly; ``round(x, 2)`` and ``bround(x, 2)`` round the decimal
    value instead and differ on values such as 0.575.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def r0(x: Column) -> Column:
    """Round half to even to a whole number, as a long."""
    return F.rint(x).cast("long")


def as_of_literal(as_of: datetime | date | str) -> Column:
    """A run date as a ``timestamp_ntz`` literal (wall-clock, no zone)."""
    if isinstance(as_of, datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def window_cutoff(as_of: datetime | date | str, months: int = 1) -> Column:
    """``as_of`` minus whole calendar months, keeping the time of day.

    Interval arithmetic clamps the day to the month end (31 March gives
    29 February); ``add_months`` would return a date and lose the time.
    """
    return as_of_literal(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))


def in_window(ts: Column | str, as_of: datetime | date | str, months: int = 1) -> Column:
    """Strictly after the cutoff; there is no upper bound. Null times fail."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts > window_cutoff(as_of, months)


def daypart(hour: Column | str) -> Column:
    """Daypart label of an hour of day; null outside 0-23."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return (
        F.when((h >= 0) & (h < 6), F.lit(DAYPART_LABELS[0]))
        .when((h >= 6) & (h < 12), F.lit(DAYPART_LABELS[1]))
        .when((h >= 12) & (h < 18), F.lit(DAYPART_LABELS[2]))
        .when((h >= 18) & (h < 24), F.lit(DAYPART_LABELS[3]))
    )


def daypart_order(label: Column | str) -> Column:
    """Chronological position (0-3) of a daypart label, for tie-breaking."""
    c = F.col(label) if isinstance(label, str) else label
    expr = F.when(c == DAYPART_LABELS[0], F.lit(0))
    for i, name in enumerate(DAYPART_LABELS[1:], start=1):
        expr = expr.when(c == name, F.lit(i))
    return expr


_DIGITS = r"^[0-9]+\z"


#: What the JSON standard leaves out but the parser would accept.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_json(body: Column) -> Column:
    """Whether the whole body is one JSON value; a name may occur twice in an object.

    The parser stops at the end of a value and ignores what follows. So the body is
    put into an array before its own digest: text after the value, or brackets
    that close the array early, then keep the digest from being the second element.
    """
    digest = F.sha2(body, 256)
    both = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == digest), F.lit(False))


def _member(body: Column, json_path: str) -> Column:
    return F.get_json_object(body, json_path)


def follower_count(body: Column | str, json_path: str) -> Column:
    """Follower count read from a landed API response body, else 0.

    The member at ``json_path`` counts when it is a whole number >= 0 or a
    text of decimal digits; a null body, text that is not JSON, an absent or
    null member, or any other value gives 0. ``get_json_object`` prints a
    JSON number and a JSON string the same way, so one digit test covers both.
    """
    b = F.col(body) if isinstance(body, str) else body
    raw = _member(b, json_path)
    return F.coalesce(F.when(_is_json(b) & raw.rlike(_DIGITS), raw.try_cast("long")), F.lit(0).cast("long"))


def follower_count_problem(body: Column | str, json_path: str) -> Column:
    """Why no follower count can be read from a body, or null when one can.

    Reasons, first that applies: ``null_body``, ``invalid_json``,
    ``missing_count`` (member absent or JSON null), ``bad_count``.
    """
    b = F.col(body) if isinstance(body, str) else body
    raw = _member(b, json_path)
    readable = raw.rlike(_DIGITS) & raw.try_cast("long").isNotNull()
    return (
        F.when(b.isNull(), F.lit("null_body"))
        .when(~_is_json(b), F.lit("invalid_json"))
        .when(raw.isNull(), F.lit("missing_count"))
        .when(~readable, F.lit("bad_count"))
    )
