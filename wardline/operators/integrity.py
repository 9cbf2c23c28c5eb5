"""Snapshot integrity: validated loading with a quarantine, orphan reports and cascading deletes.

The checks are the service database's constraints (NOT NULL, enum domains,
text lengths, rating range, keys, unique columns and required parents),
applied as DataFrame predicates because Parquet tables enforce none of them.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.common import Outcome
from wardline.schema import (
    ENUM_COLUMNS, FOREIGN_KEYS, KEYS, MAX_LENGTH, NOT_NULL, ON_DELETE, REQUIRED_PARENTS, SCHEMAS, SNAPSHOT_TABLES,
    UNIQUE,
)
from wardline.session import ensure_checkpoint_dir, scratch_path
from wardline.tables import Tables, write_table

# Order in which tables are validated: every required parent comes first.
LOAD_ORDER = (
    "officer", "ward", "citizen", "worker", "complaint", "complaint_log", "app_user", "notification",
    "complaint_feedback", "resource_usage", "public_advisory",
)
# The same tables grouped by dependency: a level needs only the levels before it.
LOAD_LEVELS = (
    ("officer", "ward", "citizen", "worker", "app_user", "public_advisory"),
    ("complaint",),
    ("complaint_log", "notification", "complaint_feedback", "resource_usage"),
)
ORDER_COLS = ("_file", "_row")


def read_with_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table read with its declared schema plus its file order (file path, row index)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def _row_checks(name: str) -> list[tuple[Column, str]]:
    checks: list[tuple[Column, str]] = []
    for c in NOT_NULL.get(name, ()):
        checks.append((F.col(c).isNull(), f"null_{c}"))
    for c, domain in ENUM_COLUMNS.get(name, {}).items():
        checks.append((F.col(c).isNotNull() & ~F.col(c).isin(*domain), f"invalid_{c}"))
    for c, n in MAX_LENGTH.get(name, {}).items():
        checks.append((F.coalesce(F.length(F.col(c)) > n, F.lit(False)), f"too_long_{c}"))
    if name == "complaint_feedback":
        checks.append((F.coalesce(~F.col("rating").between(1, 5), F.lit(False)), "invalid_rating"))
    return checks


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def _stored(values: DataFrame) -> DataFrame:
    """Values that break a check, written and read back.

    They are few in most snapshots. Once they are files, the planner knows their size and sends them to the
    rows of the table, where it would otherwise shuffle whole rows to them.
    """
    ensure_checkpoint_dir(values.sparkSession)
    path = scratch_path(values.sparkSession, "integrity")
    values.write.parquet(path)
    return values.sparkSession.read.schema(values.schema).parquet(path)


def _flag_repeats(df: DataFrame, col: str, reason: str) -> DataFrame:
    """Set ``reason`` on still-valid rows whose ``col`` value appeared earlier in file order.

    The earliest position per value is a map-side-combined ``min``, so one
    value repeated across many rows does not gather in one task.
    """
    live = F.col("reason").isNull() & F.col(col).isNotNull()
    repeated = _stored(df.where(live).groupBy(col).count().where(F.col("count") > 1).select(col))
    if repeated.isEmpty():
        return df
    first = _stored(df.where(live).join(repeated, col, "left_semi").groupBy(col).agg(F.min(F.struct(*ORDER_COLS)).alias("_first")))
    j = df.join(first, col, "left")
    later = live & F.col("_first").isNotNull() & ~(
        (F.col("_file") == F.col("_first._file")) & (F.col("_row") == F.col("_first._row")))
    return j.withColumn("reason", F.when(later, F.lit(reason)).otherwise(F.col("reason"))).drop("_first")


def validate_table(name: str, df: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """The table with ``reason``: null for valid rows, else the first failed check in constraint order.

    Parents are checked against ``accepted`` (the already-validated parent tables).
    """
    tagged = df.withColumn("reason", _first_reason(_row_checks(name)))
    tagged = _flag_repeats(tagged, KEYS[name], "duplicate_key")
    for col in UNIQUE.get(name, ()):
        tagged = _flag_repeats(tagged, col, f"duplicate_{col}")
    for col, parent in REQUIRED_PARENTS.get(name, ()):
        live = F.col("reason").isNull()
        keys = accepted[parent].select(F.col(KEYS[parent]).alias(col))
        lost = _stored(tagged.where(live & F.col(col).isNotNull()).select(col).distinct().join(keys, col, "left_anti"))
        tagged = tagged.join(lost.withColumn("_lost", F.lit(True)), col, "left")
        missing = live & (F.col(col).isNull() | F.col("_lost").isNotNull())
        tagged = tagged.withColumn("reason", F.when(missing, F.lit(f"missing_{parent}")).otherwise(F.col("reason"))).drop("_lost")
    return tagged.select(*SCHEMAS[name].fieldNames(), *ORDER_COLS, "reason")


def load_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> Outcome:
    """Read the eleven tables with declared schemas, validate them and count what passed.

    ``result``: one row per table (table_name, rows_read, rows_accepted,
    rows_rejected). ``tables`` holds each validated table under its name and
    its quarantine under ``quarantine/<name>`` (rows plus reason, file and row).

    With ``out_dir`` the validated snapshot is published as it goes:
    ``out_dir/<name>.parquet`` and ``out_dir/quarantine/<name>.parquet``, and
    child tables check their parents against the written copy, so no table is
    validated twice and the plans stay short.
    """
    accepted: dict[str, DataFrame] = {}
    quarantine: dict[str, DataFrame] = {}

    def run(name: str) -> tuple[str, DataFrame, DataFrame]:
        tagged = validate_table(name, read_with_order(spark, folder, name), accepted)
        if out_dir is None:
            return name, tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
        ok_path = os.path.join(out_dir, f"{name}.parquet")
        bad_path = os.path.join(out_dir, "quarantine", f"{name}.parquet")
        write_table(tagged.where(F.col("reason").isNull()).drop("reason", *ORDER_COLS), ok_path, name)
        tagged.where(F.col("reason").isNotNull()).write.parquet(bad_path)
        return name, spark.read.parquet(ok_path), spark.read.parquet(bad_path)

    # Tables of one dependency level are independent; their jobs run side by side.
    with ThreadPoolExecutor(max_workers=6) as pool:
        for level in LOAD_LEVELS:
            for name, ok, bad in pool.map(run, level):
                accepted[name], quarantine[name] = ok, bad
    counts = []
    for name in LOAD_ORDER:
        tally = accepted[name].select(F.lit(1).alias("_a"), F.lit(0).alias("_r")).unionByName(
            quarantine[name].select(F.lit(0).alias("_a"), F.lit(1).alias("_r")))
        counts.append(tally.agg(
            F.count(F.lit(1)).alias("rows_read"), F.sum("_a").alias("rows_accepted"), F.sum("_r").alias("rows_rejected"),
        ).select(F.lit(name).alias("table_name"), F.col("rows_read").cast("long"),
                 F.coalesce(F.col("rows_accepted"), F.lit(0)).cast("long").alias("rows_accepted"),
                 F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected")))
    result = reduce(lambda a, b: a.unionByName(b), counts)
    tables = {n: df.drop(*[c for c in ORDER_COLS if c in df.columns]) for n, df in accepted.items()}
    tables.update({f"quarantine/{n}": df for n, df in quarantine.items()})
    return Outcome(result, None, tables)


def check_references(t: Tables) -> Outcome:
    """Child rows pointing at a missing parent, per foreign-key edge (a null reference passes).

    Each child table is read once: its edges are checked by joins to the parents' distinct keys, counted in
    one aggregate and turned into one row per edge. ``tables`` holds the orphan rows of every edge.
    """
    rows, orphans = [], {}
    for child in SNAPSHOT_TABLES:
        edges = [(c, p) for (ch, c, p) in FOREIGN_KEYS if ch == child]
        if not edges:
            continue
        df = t[child]
        for col, parent in edges:
            keys = t[parent].select(F.col(KEYS[parent]).alias(f"_parent_{col}")).distinct()
            df = df.join(keys, F.col(col) == F.col(f"_parent_{col}"), "left")
        lost = {col: F.col(col).isNotNull() & F.col(f"_parent_{col}").isNull() for col, _ in edges}
        counts = df.agg(F.array(*(F.struct(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), F.lit(parent).alias("parent_table"),
            F.count(col).alias("rows_checked"), F.count_if(lost[col]).alias("orphan_rows")) for col, parent in edges)).alias("edges"))
        rows.append(counts.select(F.inline("edges")))
        for col, _ in edges:
            orphans[f"orphans/{child}.{col}"] = df.where(lost[col]).select(*SCHEMAS[child].fieldNames())
    return Outcome(reduce(lambda a, b: a.unionByName(b), rows), None, orphans)


DELETE_TABLES = (
    "ward", "officer", "worker", "complaint", "complaint_log", "notification", "complaint_feedback",
    "resource_usage", "public_advisory",
)


def delete_cascade(t: Tables, ward_ids) -> Outcome:
    """Delete wards and carry it through: cascading edges remove rows, set-null edges clear references.

    ``ward_ids`` is a list of ids or a DataFrame whose first column holds them.
    ``result``: one row per affected table (table_name, rows_removed, rows_nulled);
    ``tables``: the new version of each of those tables.
    """
    spark = t.spark
    if isinstance(ward_ids, DataFrame):
        doomed = ward_ids.select(F.col(ward_ids.columns[0]).cast("long").alias("_k"))
    else:
        doomed = spark.createDataFrame([(int(i),) for i in ward_ids], "_k long")
    removed: dict[str, DataFrame] = {"ward": t.ward.join(doomed.distinct(), F.col("ward_id") == F.col("_k"), "left_semi")
                                     .select(F.col("ward_id").alias("_k")).distinct()}
    order = ("ward", "officer", "worker", "complaint", "complaint_log", "notification", "complaint_feedback",
             "resource_usage", "public_advisory")
    new_tables, rows = {}, []
    for name in order:
        df = t[name].withColumn("_gone", F.lit(False)).withColumn("_nulled", F.lit(False))
        if name == "ward":
            df = df.join(removed["ward"].withColumn("_x", F.lit(True)), F.col("ward_id") == F.col("_k"), "left")
            df = df.withColumn("_gone", F.col("_x").isNotNull()).drop("_k", "_x")
        for child, col, parent in FOREIGN_KEYS:
            if child != name or parent not in removed:
                continue
            hit = removed[parent].select(F.col("_k").alias(f"_r_{col}"), F.lit(True).alias(f"_h_{col}"))
            df = df.join(hit, F.col(col) == F.col(f"_r_{col}"), "left").drop(f"_r_{col}")
            matched = F.col(f"_h_{col}").isNotNull()
            if ON_DELETE[(child, col)] == "cascade":
                df = df.withColumn("_gone", F.col("_gone") | matched)
            else:
                df = df.withColumn("_nulled", F.col("_nulled") | matched).withColumn(
                    col, F.when(matched, F.lit(None).cast(SCHEMAS[name][col].dataType)).otherwise(F.col(col)))
            df = df.drop(f"_h_{col}")
        key = KEYS[name]
        if name != "ward":
            removed[name] = df.where("_gone").select(F.col(key).alias("_k")).distinct()
        new_tables[name] = df.where(~F.col("_gone")).select(*SCHEMAS[name].fieldNames())
        rows.append(df.agg(
            F.count(F.when(F.col("_gone"), 1)).alias("rows_removed"),
            F.count(F.when(~F.col("_gone") & F.col("_nulled"), 1)).alias("rows_nulled"),
        ).select(F.lit(name).alias("table_name"), F.col("rows_removed").cast("long"), F.col("rows_nulled").cast("long")))
    return Outcome(reduce(lambda a, b: a.unionByName(b), rows), None, new_tables)


def duplicate_name_wards(ward: DataFrame) -> DataFrame:
    """Ward ids whose exact name already belongs to a lower-numbered ward (candidates for clean-up)."""
    first = ward.groupBy("ward_name").agg(F.min("ward_id").alias("_first"))
    return ward.join(first, "ward_name").where(F.col("ward_id") != F.col("_first")).select("ward_id")


# Reference SQL (DuckDB dialect) for the integrity reports; file order is the
# scan order of each table.
def _load_snapshot_sql() -> str:
    ctes, selects = [], []
    for name in LOAD_ORDER:
        checks = []
        for c in NOT_NULL.get(name, ()):
            checks.append(f"WHEN {c} IS NULL THEN 'null_{c}'")
        for c, domain in ENUM_COLUMNS.get(name, {}).items():
            vals = ", ".join(f"'{v}'" for v in domain)
            checks.append(f"WHEN {c} NOT IN ({vals}) THEN 'invalid_{c}'")
        for c, n in MAX_LENGTH.get(name, {}).items():
            checks.append(f"WHEN length({c}) > {n} THEN 'too_long_{c}'")
        if name == "complaint_feedback":
            checks.append("WHEN rating NOT BETWEEN 1 AND 5 THEN 'invalid_rating'")
        reason = f"CASE {' '.join(checks)} END" if checks else "NULL"
        ctes.append(f"{name}__o AS (SELECT *, row_number() OVER () AS _pos FROM {name})")
        ctes.append(f"{name}__c AS (SELECT * FROM {name}__o WHERE ({reason}) IS NULL)")
        prev = f"{name}__c"
        for col in (KEYS[name], *UNIQUE.get(name, ())):
            ctes.append(f"{name}__{col}_u AS (SELECT * FROM {prev} WHERE {col} IS NULL OR _pos = "
                        f"(SELECT min(_pos) FROM {prev} x WHERE x.{col} = {prev}.{col}))")
            prev = f"{name}__{col}_u"
        for col, parent in REQUIRED_PARENTS.get(name, ()):
            ctes.append(f"{name}__{col}_p AS (SELECT * FROM {prev} WHERE {col} IN (SELECT {KEYS[parent]} FROM {parent}__ok))")
            prev = f"{name}__{col}_p"
        ctes.append(f"{name}__ok AS (SELECT * FROM {prev})")
        selects.append(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
                       f"(SELECT count(*) FROM {name}__ok) AS rows_accepted, "
                       f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM {name}__ok) AS rows_rejected")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL ".join(selects)


def _check_references_sql() -> str:
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
            f"count({col}) AS rows_checked, "
            f"count(CASE WHEN {col} IS NOT NULL AND {col} NOT IN (SELECT {KEYS[parent]} FROM {parent} "
            f"WHERE {KEYS[parent]} IS NOT NULL) THEN 1 END) AS orphan_rows FROM {child}")
    return "\nUNION ALL ".join(parts)


LOAD_SNAPSHOT_SQL = _load_snapshot_sql()
CHECK_REFERENCES_SQL = _check_references_sql()

DELETE_CASCADE_SQL = """
WITH doomed AS (SELECT ward_id FROM ward w WHERE ward_id <> (SELECT min(ward_id) FROM ward x WHERE x.ward_name = w.ward_name)),
gone_c AS (SELECT complaint_id FROM complaint WHERE ward_id IN (SELECT ward_id FROM doomed))
SELECT 'ward' AS table_name, (SELECT count(*) FROM ward WHERE ward_id IN (SELECT ward_id FROM doomed)) AS rows_removed,
       0 AS rows_nulled
UNION ALL SELECT 'officer', 0, (SELECT count(*) FROM officer WHERE ward_id IN (SELECT ward_id FROM doomed))
UNION ALL SELECT 'worker', 0, (SELECT count(*) FROM worker WHERE ward_id IN (SELECT ward_id FROM doomed))
UNION ALL SELECT 'complaint', (SELECT count(*) FROM complaint WHERE ward_id IN (SELECT ward_id FROM doomed)), 0
UNION ALL SELECT 'complaint_log', (SELECT count(*) FROM complaint_log WHERE complaint_id IN (SELECT * FROM gone_c)), 0
UNION ALL SELECT 'notification', (SELECT count(*) FROM notification WHERE complaint_id IN (SELECT * FROM gone_c)), 0
UNION ALL SELECT 'complaint_feedback', (SELECT count(*) FROM complaint_feedback WHERE complaint_id IN (SELECT * FROM gone_c)), 0
UNION ALL SELECT 'resource_usage', (SELECT count(*) FROM resource_usage WHERE complaint_id IN (SELECT * FROM gone_c)), 0
UNION ALL SELECT 'public_advisory', (SELECT count(*) FROM public_advisory WHERE ward_id IN (SELECT ward_id FROM doomed)), 0
"""
