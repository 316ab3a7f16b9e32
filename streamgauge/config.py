"""Run parameters and per-platform specifications."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# The usual run date of the monthly profile job.
DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class ProfileConfig:
    """Thresholds and constants of the profile job.

    The defaults are the production values: a one-month window, one ad tick per
    ten minutes (6 per hour), one audience poll per 200 seconds (18 per hour),
    creators need more than 6 CPM ticks, exposure must exceed 0.3, a leading
    category needs a 10% share and the walk stops once 80% is covered, two
    dayparts are reported and the price per impression is 2.
    """

    window_months: int = 1
    ticks_per_hour: int = 6
    polls_per_hour: int = 18
    min_ticks_exclusive: int = 6
    min_exposure_exclusive: float = 0.3
    max_exposure: float = 1.0
    min_category_share: float = 0.1
    category_coverage: float = 0.8
    top_dayparts: int = 2
    price: int = 2
    other_label: str = "기타"


@dataclass(frozen=True)
class PlatformSpec:
    """Where a platform's broadcasts, polls, categories and accounts live.

    Column maps translate the platform's own column names to the shared shape
    used by every operator: broadcasts (streamId, streamerId, startDate) and
    polls (streamId, viewer, gameId, time).
    """

    name: str
    broadcasts_table: str
    broadcast_columns: tuple[tuple[str, str], ...]
    polls_table: str
    poll_columns: tuple[tuple[str, str], ...]
    categories_table: str
    category_id_column: str
    category_name_column: str
    category_name_kr_column: str
    keep_unknown_categories: bool
    account_column: str
    follower_json_path: str

    def broadcast_column(self, shared: str) -> str:
        return dict(self.broadcast_columns)[shared]

    def poll_column(self, shared: str) -> str:
        return dict(self.poll_columns)[shared]


TWITCH = PlatformSpec(
    name="twitch",
    broadcasts_table="twitch_stream",
    broadcast_columns=(("streamId", "streamId"), ("streamerId", "streamerId"), ("startDate", "startedAt")),
    polls_table="twitch_stream_detail",
    poll_columns=(("streamId", "streamId"), ("viewer", "viewer"), ("gameId", "gameId"), ("time", "time")),
    categories_table="twitch_game",
    category_id_column="gameId",
    category_name_column="gameName",
    category_name_kr_column="gameNameKr",
    keep_unknown_categories=False,
    account_column="creatorTwitchOriginalId",
    follower_json_path="$.total",
)

AFREECA = PlatformSpec(
    name="afreeca",
    broadcasts_table="afreeca_broad",
    broadcast_columns=(("streamId", "broadId"), ("streamerId", "userId"), ("startDate", "createdAt")),
    polls_table="afreeca_broad_detail",
    poll_columns=(("streamId", "broadId"), ("viewer", "viewCount"), ("gameId", "broadCategory"), ("time", "createdAt")),
    categories_table="afreeca_category",
    category_id_column="categoryId",
    # Afreeca categories carry only a Korean name; it fills both name columns.
    category_name_column="categoryNameKr",
    category_name_kr_column="categoryNameKr",
    keep_unknown_categories=True,
    account_column="afreecaId",
    follower_json_path="$.station.upd.fan_cnt",
)

PLATFORMS = {TWITCH.name: TWITCH, AFREECA.name: AFREECA}


def platform_spec(platform: str | PlatformSpec) -> PlatformSpec:
    if isinstance(platform, PlatformSpec):
        return platform
    try:
        return PLATFORMS[platform]
    except KeyError:
        raise ValueError(f"unknown platform {platform!r}; expected one of {sorted(PLATFORMS)}") from None
