"""CSV snapshots of the working tables, for debugging replays.

Snapshots are UTF-8 CSV with a header, one table per platform, which each write
replaces, also with an empty result. Text holding the
delimiter, quotes or line breaks is quoted with doubled quotes, padding
spaces are kept as stored; a null is an
empty field and an empty text is ``""``, so both survive a read with the
declared schema, as do leading zeros in IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgauge.sources.schemas import IMPRESSIONS_SCHEMA, PROFILE_SCHEMA, SAMPLES_SCHEMA, struct_of
from streamgauge.sources.sinks import current_version, replace_table

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    # The parser hands an unquoted empty field over as nullValue and a quoted
    # "" as emptyValue; a marker that never occurs keeps the two apart.
    "nullValue": "\u0000\u0001null",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_snapshot_write(df: DataFrame, path: str, platform: str) -> None:
    """Write ``df`` as the platform's CSV snapshot under ``path``, replacing only that platform."""
    replace_table(df, f"{path.rstrip('/')}/platform={platform}", fmt="csv", **_CSV_OPTIONS)


def csv_snapshot_read(spark: SparkSession, path: str, platform: str, schema: str) -> DataFrame:
    """Read one platform's snapshot with its declared schema (IDs stay text); no rows if there is none."""
    version = current_version(spark, f"{path.rstrip('/')}/platform={platform}")
    if version is None:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(struct_of(schema))
    for k, v in _READ_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(version)


def write_samples_snapshot(samples: DataFrame, path: str, platform: str) -> None:
    csv_snapshot_write(samples.select(*struct_of(SAMPLES_SCHEMA).fieldNames()), path, platform)


def read_samples_snapshot(spark: SparkSession, path: str, platform: str) -> DataFrame:
    return csv_snapshot_read(spark, path, platform, SAMPLES_SCHEMA)


def write_impressions_snapshot(impressions: DataFrame, path: str, platform: str) -> None:
    csv_snapshot_write(impressions.select(*struct_of(IMPRESSIONS_SCHEMA).fieldNames()), path, platform)


def read_impressions_snapshot(spark: SparkSession, path: str, platform: str) -> DataFrame:
    return csv_snapshot_read(spark, path, platform, IMPRESSIONS_SCHEMA)


def write_profile_csv(profiles: DataFrame, path: str, platform: str) -> None:
    """The replay's output: the profile as a CSV snapshot instead of the table."""
    csv_snapshot_write(profiles, path, platform)


def read_profile_csv(spark: SparkSession, path: str, platform: str) -> DataFrame:
    """Read a profile written by ``write_profile_csv`` with the profile schema."""
    return csv_snapshot_read(spark, path, platform, PROFILE_SCHEMA)
