"""Publishing profiles: per-platform replace, the scheduled two-platform run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from streamgauge.config import DEFAULT_AS_OF, PLATFORMS, ProfileConfig
from streamgauge.plans.profiles import PlatformRun, with_platform
from streamgauge.sources.schemas import PROFILE_COLUMNS, PROFILE_SCHEMA
from streamgauge.sources.sinks import materialize, read_table, replace_table
from streamgauge.sources.tables import Sources

log = logging.getLogger(__name__)


def publish_profiles(profiles: DataFrame, path: str, platform: str, keep_if_empty: bool = True) -> DataFrame:
    """Replace one platform's profile table with ``profiles``; return the rows.

    The rows are computed once before they are written. A failure leaves the old
    table whole, and so does an empty result unless ``keep_if_empty`` is off.
    """
    staged = materialize(profiles.select(*PROFILE_COLUMNS))
    if not (keep_if_empty and staged.isEmpty()):
        replace_table(staged, f"{path}/platform={platform}")
    return staged


def read_profile_table(spark, path: str, platform: str) -> DataFrame:
    """The current rows of one platform's profile table."""
    return read_table(spark, f"{path}/platform={platform}", PROFILE_SCHEMA).select(*PROFILE_COLUMNS)


def refresh_profiles(
    sources: Sources,
    path: str,
    as_of=DEFAULT_AS_OF,
    config: ProfileConfig | None = None,
    platforms=("twitch", "afreeca"),
) -> DataFrame:
    """The scheduled run: each platform in turn replaces its own profile table.

    One ``as_of`` serves both platforms. A platform that fails keeps its table
    and does not stop the other; the failure is raised after both have run.
    """
    config = config or ProfileConfig()
    published = []
    failures = []
    for name in platforms:
        try:
            rows = publish_profiles(PlatformRun(sources, PLATFORMS[name], as_of, config).profiles, path, name)
            published.append(with_platform(rows, name))
        except Exception as exc:
            log.exception("profile run failed for %s", name)
            failures.append((name, exc))
    if failures:
        raise RuntimeError(f"profile run failed for {[n for n, _ in failures]}") from failures[0][1]
    out = published[0]
    for df in published[1:]:
        out = out.unionByName(df)
    return out


def refresh_rows(
    sources: Sources, as_of=DEFAULT_AS_OF, config: ProfileConfig | None = None, poll_cells: dict | None = None
) -> DataFrame:
    """Both platforms' profile rows with a platform column, without writing them.

    ``poll_cells`` may hold each platform's precomputed poll cells (shared by
    runs for several dates).
    """
    config = config or ProfileConfig()
    cells = poll_cells or {}
    parts = [
        with_platform(
            PlatformRun(sources, spec, as_of, config, given_poll_cells=cells.get(spec.name)).profiles, spec.name
        )
        for spec in PLATFORMS.values()
    ]
    return parts[0].unionByName(parts[1])
