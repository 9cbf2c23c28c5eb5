"""Apply the whole mixed request log to a snapshot and publish the next version of every table.

Accounts, citizens, wards and workers come first, then filings, since the other requests refer
to them. Status changes and assignments are then replayed as one sequence in request order
(``plans/timeline.py``); feedback is judged by the status its complaint had when it arrived. Material usage
and advisories depend on none of these. Inside each kind requests apply in request
order. A request for a complaint that is filed only later is rejected, and a worker can be
assigned only from the request on that created them. Between the steps the changed tables are
written to the run folder and read back, which cuts the lineage and keeps every plan short.

An account, citizen or ward created by the log counts as present for the whole log; cutting
the log into more stretches (``segments``) narrows that.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import intake
from wardline.operators.common import Outcome
from wardline.plans.timeline import replay_timeline
from wardline.schema import SCHEMAS, SNAPSHOT_TABLES
from wardline.sources.requests import COMMAND_COLUMNS, dedupe_requests
from wardline.tables import Tables, write_table


def _publish(spark: SparkSession, t: Tables, changed: dict[str, DataFrame], folder: str) -> Tables:
    fresh = {}
    for name, df in changed.items():
        path = os.path.join(folder, f"{name}.parquet")
        write_table(df.select(*SCHEMAS[name].fieldNames()), path, name)
        fresh[name] = spark.read.schema(SCHEMAS[name]).parquet(path)
    return t.with_tables(**fresh)


def replay_requests(spark: SparkSession, t: Tables, out_dir: str, segments: int = 1) -> Outcome:
    """Replay ``t.api_request`` over the snapshot ``t`` into ``out_dir``.

    With ``segments`` > 1 the log is cut into that many consecutive request_id
    ranges, replayed one after another (each through all kinds), which brings
    the order of effects closer to request order at the cost of more phases.

    Writes ``out_dir/<table>.parquet`` for every snapshot table and
    ``out_dir/quarantine.parquet`` (every rejected request with its reason).
    ``result``: one row per table with rows before and after.
    """
    before = {n: t[n] for n in SNAPSHOT_TABLES}
    rejected: list[DataFrame] = []
    log = t.api_request
    if segments > 1:
        cuts = sorted(set(log.approxQuantile("request_id", [i / segments for i in range(1, segments)], 0.001)))
        bounds = [None, *cuts, None]
        parts = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("request_id") > F.lit(lo))
            if hi is not None:
                cond = cond & (F.col("request_id") <= F.lit(hi))
            parts.append(log.where(cond))
    else:
        parts = [log]
    cur = t
    for k, part in enumerate(parts):
        cur = _replay_segment(spark, cur.with_tables(api_request=part), os.path.join(out_dir, "_phases", f"{k:03d}"),
                              rejected)
    final = _publish(spark, cur, {n: cur[n] for n in SNAPSHOT_TABLES}, out_dir)
    reduce(lambda a, b: a.unionByName(b), rejected).write.parquet(
        os.path.join(out_dir, "quarantine.parquet"))
    counts = [
        before[n].agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit(n).alias("table_name"), "rows_before", final[n].select(F.count(F.lit(1))).scalar().alias("rows_after"))
        for n in SNAPSHOT_TABLES
    ]
    return Outcome(reduce(lambda a, b: a.unionByName(b), counts), spark.read.parquet(os.path.join(out_dir, "quarantine.parquet")),
                   {n: final[n] for n in SNAPSHOT_TABLES})


def _replay_segment(spark: SparkSession, t: Tables, work: str, rejected: list[DataFrame]) -> Tables:
    """Apply one stretch of the log kind by kind; returns the tables after it."""

    def phase(i: int, out: Outcome, changed: dict[str, DataFrame]) -> Tables:
        folder = os.path.join(work, f"{i:02d}")
        if out.rejected is not None:
            path = os.path.join(folder, "_rejected.parquet")
            out.rejected.select(*COMMAND_COLUMNS, "reason").write.parquet(path)
            rejected.append(spark.read.parquet(path))
        published = _publish(spark, cur, changed, folder)
        for df in held:
            df.unpersist()
        held.clear()
        return published

    held: list[DataFrame] = []

    def hold(df: DataFrame) -> DataFrame:
        # The phase's tables are all built from this result; caching it runs the operator once.
        held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def created(rows: DataFrame, key: str, name: str) -> DataFrame:
        path = os.path.join(work, name)
        rows.select(key, F.col("request_id").alias("seq")).write.parquet(path)
        return spark.read.parquet(path)

    cur = t
    out = intake.register_users(cur)
    hold(out.result)
    cur = phase(1, out, {"app_user": out.tables["app_user"]})
    out = intake.register_citizens(cur)
    hold(out.result)
    cur = phase(2, out, {"citizen": out.tables["citizen"]})
    out = intake.create_wards(cur)
    hold(out.result)
    cur = phase(3, out, {"ward": out.tables["ward"]})
    out = intake.create_workers(cur)
    hired = created(hold(out.result), "worker_id", "hired")
    cur = phase(4, out, {"worker": out.tables["worker"]})
    out = intake.file_complaints(cur)
    filed = created(hold(out.result), "complaint_id", "filed")
    cur = phase(5, out, out.tables)
    log = cur.api_request
    early = log.join(filed.withColumnRenamed("complaint_id", "path_id"), "path_id").where(
        F.col("endpoint").contains("/complaints/{id}/") & (F.col("request_id") < F.col("seq"))).select("request_id").distinct()
    unknown = dedupe_requests(log.join(early, "request_id", "left_semi")).select(
        *COMMAND_COLUMNS, F.lit(intake.NOT_FOUND).alias("reason"))
    cur = phase(6, Outcome(filed, unknown), {"api_request": log.join(early, "request_id", "left_anti")})
    out = replay_timeline(cur, os.path.join(work, "timeline"), hired)
    status_at = out.tables.pop("status_at")
    before = cur
    cur = phase(7, out, out.tables)
    # The statuses were taken from the tables before the phase, whose files are still there.
    out = intake.upsert_feedback(before, status_at)
    hold(out.result)
    cur = phase(8, out, {"complaint_feedback": out.tables["complaint_feedback"]})
    out = intake.log_resources(cur)
    hold(out.result)
    cur = phase(9, out, {"resource_usage": out.tables["resource_usage"]})
    out = intake.post_advisories(cur)
    hold(out.result)
    cur = phase(10, out, {"public_advisory": out.tables["public_advisory"]})
    return cur
