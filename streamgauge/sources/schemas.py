"""Declared schemas of the ten source tables, and of the snapshots and outputs."""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_SCHEMAS: dict[str, str] = {
    "creator_info": "creatorId string, creatorTwitchOriginalId string, afreecaId string, createdAt timestamp_ntz",
    "campaign_log": "creatorId string, campaignId string, date timestamp_ntz, type string",
    "tracking": "clickId bigint, creatorId string, clickedTime timestamp_ntz",
    "twitch_stream": "streamId string, streamerId string, startedAt timestamp_ntz, title string",
    "twitch_stream_detail": "streamId string, viewer bigint, gameId string, time timestamp_ntz",
    "twitch_game": "gameId string, gameName string, gameNameKr string",
    "afreeca_broad": "broadId string, userId string, createdAt timestamp_ntz, broadTitle string",
    "afreeca_broad_detail": "broadId string, viewCount bigint, broadCategory string, createdAt timestamp_ntz",
    "afreeca_category": "categoryId string, categoryNameKr string",
    "follower_responses": (
        "responseId bigint, platform string, streamerId string, fetchedAt timestamp_ntz, status int, body string"
    ),
}

# The event-time column of each source, used for windowed reads and audits.
SOURCE_TIME_COLUMNS: dict[str, str] = {
    "campaign_log": "date",
    "tracking": "clickedTime",
    "twitch_stream": "startedAt",
    "twitch_stream_detail": "time",
    "afreeca_broad": "createdAt",
    "afreeca_broad_detail": "createdAt",
    "follower_responses": "fetchedAt",
    "creator_info": "createdAt",
}

SAMPLES_SCHEMA = (
    "gameNameKr string, gameName string, streamerId string, streamId string, viewer bigint, "
    "gameId string, startDate timestamp_ntz, hour int"
)
IMPRESSIONS_SCHEMA = "streamerId string, impression_time double, creatorId string"

# Profile columns in the order they are written.
PROFILE_COLUMNS = (
    "followers",
    "ctr",
    "airtime",
    "viewer",
    "impression",
    "cost",
    "content",
    "openHour",
    "timeGraphData",
    "contentsGraphData",
    "peakview",
    "rip",
    "creatorId",
)
PROFILE_SCHEMA = (
    "followers bigint, ctr bigint, airtime bigint, viewer bigint, impression bigint, cost bigint, "
    "content string, openHour string, timeGraphData string, contentsGraphData string, "
    "peakview bigint, rip double, creatorId string"
)


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
