"""The raw API request log as ordered commands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import body as B
from wardline.tables import Tables

COMMAND_COLUMNS = ("seq", "ts", "user_id", "kind", "path_id", "body", "photo_name", "photo_bytes")


def unique_by_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key`` for lookups; if a key repeats, the smallest row wins.

    Lookups through this never multiply the rows that join to them. The choice
    is deterministic, so a recomputed task picks the same row.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*cols)).alias("_r")).select(key, "_r.*")


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One command per distinct request_id, with ``body_valid`` for JSON-object bodies.

    Copies of a request_id are identical, so any one stands for all. ``seq`` is the
    request_id (the arrival order); ``ts`` is the client's received_at even when it
    runs behind ``seq``. A null body (auto-assign sends none) counts as valid.
    """
    d = requests.dropDuplicates(["request_id"])
    return d.select(
        F.col("request_id").alias("seq"),
        F.col("received_at").alias("ts"),
        "user_id",
        F.col("endpoint").alias("kind"),
        "path_id",
        "body",
        "photo_name",
        "photo_bytes",
        (F.col("body").isNull() | B.is_object(B.parse(F.col("body")))).alias("body_valid"),
    )


def split_invalid_bodies(commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) where quarantined rows carry reason 'invalid_body'."""
    bad = commands.where(~F.col("body_valid")).withColumn("reason", F.lit("invalid_body"))
    return commands.where(F.col("body_valid")), bad


def commands_for(tables: Tables, endpoint: str) -> DataFrame:
    """Distinct requests of one endpoint, parsed, with the author's role.

    The endpoint filter runs before de-duplication so only that endpoint's rows
    are shuffled. ``v`` is the parsed body (VARIANT) and ``role`` is null for
    anonymous or unknown users.
    """
    raw = tables.api_request.where(F.col("endpoint") == endpoint)
    cmds = dedupe_requests(raw).withColumn("v", B.parse(F.col("body")))
    users = unique_by_key(tables.app_user, "user_id", ["role", "officer_id", "citizen_id"])
    return cmds.join(users.withColumnRenamed("user_id", "_uid"), F.col("user_id") == F.col("_uid"), "left").drop("_uid")


def reason_chain(*checks: tuple[object, str]):
    """First failing check's reason, or null: ``checks`` are (failure condition, reason) in order."""
    expr = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(True))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def role_allowed(role, allowed: tuple[str, ...] | str | None):
    """Whether the role passes an endpoint policy (see ``schema.ENDPOINT_POLICY``)."""
    if allowed is None:
        return F.lit(True)
    if allowed == "any":
        return role.isNotNull()
    return F.coalesce(role.isin(*allowed), F.lit(False))
