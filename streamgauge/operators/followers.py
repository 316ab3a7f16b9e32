"""Follower counts from landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, PlatformSpec
from streamgauge.functions import as_of_literal, follower_count, follower_count_problem, in_window
from streamgauge.operators.sequence import neighbour_in_order


# (platform name, JSON path of the follower count) for every platform.
_COUNT_PATHS = [(spec.name, spec.follower_json_path) for spec in PLATFORMS.values()]


def follower_of_row(platform_col: str = "platform", body_col: str = "body") -> F.Column:
    """Follower count of a response row, by its platform's reading rule (0 if unreadable)."""
    expr = None
    for name, path in _COUNT_PATHS:
        branch = follower_count(body_col, path)
        expr = F.when(F.col(platform_col) == name, branch) if expr is None else expr.when(F.col(platform_col) == name, branch)
    return expr.otherwise(F.lit(0).cast("long"))


def problem_of_row(platform_col: str = "platform", body_col: str = "body") -> F.Column:
    """Why a response row is unreadable by its platform's rule, or null."""
    expr = None
    for name, path in _COUNT_PATHS:
        branch = follower_count_problem(body_col, path)
        expr = F.when(F.col(platform_col) == name, branch) if expr is None else expr.when(F.col(platform_col) == name, branch)
    return expr


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Re-delivered copies (same responseId) collapse to one response."""
    return responses.dropDuplicates(["responseId"])


def latest_responses(responses: DataFrame, spec: PlatformSpec, as_of) -> DataFrame:
    """Each account's latest response at or before ``as_of``; ties to the larger responseId.

    A max over a (fetchedAt, responseId, body) struct is a plain aggregate with
    a map-side combine, so an account fetched very often still shuffles one
    row per task. Copies share their responseId and so their whole row.
    """
    latest = F.max(F.struct("fetchedAt", "responseId", "body")).alias("latest")
    return (
        responses.where((F.col("platform") == F.lit(spec.name)) & (F.col("fetchedAt") <= as_of_literal(as_of)))
        .groupBy("streamerId")
        .agg(latest)
        .select("streamerId", F.col("latest.fetchedAt").alias("fetchedAt"), F.col("latest.body").alias("body"))
    )


def follower_counts(targets: DataFrame, responses: DataFrame, spec: PlatformSpec, as_of) -> DataFrame:
    """Follower count per distinct target account; any failure or no response gives 0."""
    latest = latest_responses(responses, spec, as_of).select(
        "streamerId", follower_count("body", spec.follower_json_path).alias("follower")
    )
    return (
        targets.select("streamerId")
        .distinct()
        .join(latest, "streamerId", "left")
        .select("streamerId", F.coalesce("follower", F.lit(0).cast("long")).alias("follower"))
    )


def follower_fetch_list(exposure: DataFrame, responses: DataFrame, spec: PlatformSpec, as_of) -> DataFrame:
    """Accounts of exposed creators with their last fetch time at or before ``as_of``."""
    last = (
        responses.where((F.col("platform") == F.lit(spec.name)) & (F.col("fetchedAt") <= as_of_literal(as_of)))
        .groupBy("streamerId")
        .agg(F.max("fetchedAt").alias("last_fetched"))
    )
    return exposure.select("streamerId").distinct().join(last, "streamerId", "left").select("streamerId", "last_fetched")


def follower_response_quarantine(responses: DataFrame) -> DataFrame:
    """Distinct responses whose count cannot be read, with the first reason."""
    return (
        distinct_responses(responses)
        .select("responseId", "platform", "streamerId", "fetchedAt", "status", problem_of_row().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def readable_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses with a readable count, as (platform, streamerId, fetchedAt, responseId, follower)."""
    return (
        distinct_responses(responses)
        .where(problem_of_row().isNull())
        .select("platform", "streamerId", "fetchedAt", "responseId", follower_of_row().alias("follower"))
    )


def follower_growth(responses: DataFrame, as_of, months: int = 1) -> DataFrame:
    """First and last readable count per account over the window, and the change.

    Min/max over (fetchedAt, responseId, follower) structs keep this a
    combinable aggregate instead of a per-account sort.
    """
    rows = readable_responses(responses).where(
        in_window("fetchedAt", as_of, months) & (F.col("fetchedAt") <= as_of_literal(as_of))
    )
    key = F.struct("fetchedAt", "responseId", "follower")
    return (
        rows.groupBy("platform", "streamerId")
        .agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("responses"))
        .select(
            "platform",
            "streamerId",
            F.col("first.follower").alias("first_follower"),
            F.col("last.follower").alias("last_follower"),
            (F.col("last.follower") - F.col("first.follower")).alias("change"),
            "responses",
        )
    )


def follower_history(responses: DataFrame) -> DataFrame:
    """Validity intervals of each account's follower count.

    One row per readable response whose count differs from the account's
    previous readable one; ``valid_to`` is the next such row's ``valid_from``.
    Previous and next rows come from ``neighbour_in_order``, so an account
    fetched very often is still spread over many tasks.
    """
    keys, order = ["platform", "streamerId"], ["fetchedAt", "responseId"]
    paired = neighbour_in_order(readable_responses(responses), keys, order, ["follower"], "previous")
    changes = paired.where(F.col("prev_follower").isNull() | (F.col("prev_follower") != F.col("follower")))
    closed = neighbour_in_order(changes.drop("prev_follower"), keys, order, ["fetchedAt"], "next")
    return closed.select(
        "platform",
        "streamerId",
        "follower",
        F.col("fetchedAt").alias("valid_from"),
        F.col("next_fetchedAt").alias("valid_to"),
    )
