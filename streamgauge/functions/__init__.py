"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from streamgauge.functions.core import (
    DAYPART_LABELS,
    as_of_literal,
    daypart,
    daypart_order,
    follower_count,
    follower_count_problem,
    in_window,
    r0,
    r2,
    window_cutoff,
)

__all__ = [
    "DAYPART_LABELS",
    "as_of_literal",
    "daypart",
    "daypart_order",
    "follower_count",
    "follower_count_problem",
    "in_window",
    "r0",
    "r2",
    "window_cutoff",
]
