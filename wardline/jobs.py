"""Runnable jobs: each takes a Spark session and a folder of service tables.

Every function here reads ``<folder>/<table>.parquet`` with the declared
schemas, runs one operator with its default parameters and returns the lazy
result DataFrame. Operators that change tables also have a ``publish_*`` or
``write_*`` step in their module for writing the new versions to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import (analytics, citizens, dispatch, history, intake, integrity, lifecycle, listings, misfiled,
                                open_data, outbox, reports, returns, routes, sites)
from wardline.plans import catalog, replay
from wardline.session import RECOMMENDED_CONF, ensure_checkpoint_dir, scratch_path
from wardline.sources import json_dump, photos, requests
from wardline.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    # Months, calendar days and timestamp text are defined in UTC, and a JSON object may repeat a key.
    for setting in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        spark.conf.set(setting, RECOMMENDED_CONF[setting])
    return Tables.read(spark, folder)


def ward_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ward_status_counts(_t(spark, folder))


def ward_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of every ward id that appears in the complaint table (an id set given as a DataFrame)."""
    t = _t(spark, folder)
    return analytics.ward_summary(t, t.complaint.select("ward_id").distinct())


def ward_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ward_scorecard(_t(spark, folder))


def ward_scorecard_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ward_scorecard_calendar(_t(spark, folder))


def scorecard_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.scorecard_totals(_t(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_trend(_t(spark, folder))


def damage_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.damage_breakdown(_t(spark, folder))


def resolution_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.resolution_rate(_t(spark, folder))


def map_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.map_stats(_t(spark, folder))


def map_wards(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.map_wards(_t(spark, folder))


def roster_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.roster_counts(_t(spark, folder))


def ward_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ward_ranking(_t(spark, folder))


def wards_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.wards_by_volume(_t(spark, folder))


def resolution_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.resolution_time_percentiles(_t(spark, folder))


def distinct_reporters_per_ward(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.distinct_reporters_per_ward(_t(spark, folder))


def worker_availability_audit(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.worker_availability_audit(_t(spark, folder))


def enrich_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return listings.enrich_complaints(_t(spark, folder))


def complaint_detail(spark: SparkSession, folder: str) -> DataFrame:
    return listings.complaint_detail(_t(spark, folder))


def list_wards(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_wards(_t(spark, folder))


def list_workers(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_workers(_t(spark, folder))


def list_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_complaints(_t(spark, folder))


def active_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return listings.active_complaints(_t(spark, folder))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    return listings.map_points(_t(spark, folder))


def filter_map_points(spark: SparkSession, folder: str) -> DataFrame:
    return listings.filter_map_points(_t(spark, folder))


def sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return listings.sla_breaches(_t(spark, folder))


def top_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return listings.top_sla_breaches(_t(spark, folder))


def active_advisories(spark: SparkSession, folder: str) -> DataFrame:
    return listings.active_advisories(_t(spark, folder))


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    return listings.audit_trail(_t(spark, folder))


def feedback_for(spark: SparkSession, folder: str) -> DataFrame:
    return listings.feedback_for(_t(spark, folder))


def resources_for(spark: SparkSession, folder: str) -> DataFrame:
    return listings.resources_for(_t(spark, folder))


def list_citizens(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_citizens(_t(spark, folder))


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.dedupe_requests(_t(spark, folder).api_request)


def authorize_commands(spark: SparkSession, folder: str) -> DataFrame:
    return intake.authorize_commands(_t(spark, folder)).result


def ingest_photos(spark: SparkSession, folder: str) -> DataFrame:
    return intake.ingest_photos(_t(spark, folder))


def register_citizens(spark: SparkSession, folder: str) -> DataFrame:
    return intake.register_citizens(_t(spark, folder)).result


def register_users(spark: SparkSession, folder: str) -> DataFrame:
    return intake.register_users(_t(spark, folder)).result


def create_wards(spark: SparkSession, folder: str) -> DataFrame:
    return intake.create_wards(_t(spark, folder)).result


def create_workers(spark: SparkSession, folder: str) -> DataFrame:
    return intake.create_workers(_t(spark, folder)).result


def file_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return intake.file_complaints(_t(spark, folder)).result


def log_resources(spark: SparkSession, folder: str) -> DataFrame:
    return intake.log_resources(_t(spark, folder)).result


def post_advisories(spark: SparkSession, folder: str) -> DataFrame:
    return intake.post_advisories(_t(spark, folder)).result


def upsert_feedback(spark: SparkSession, folder: str) -> DataFrame:
    return intake.upsert_feedback(_t(spark, folder)).result


def apply_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.apply_status_changes(_t(spark, folder)).result


def _transitions(t: Tables) -> DataFrame:
    return lifecycle.apply_status_changes(t).result


def derive_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.derive_audit_log(t, _transitions(t))


def stamp_resolved_at(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.stamp_resolved_at(t, _transitions(t))


def release_workers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.release_workers(t, _transitions(t))


def net_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes between the stored complaint table and one where the latest status request of each complaint applied."""
    t = _t(spark, folder)
    return lifecycle.net_status_changes(t.complaint, lifecycle.latest_requested_status(t))


def trigger_notifications(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return outbox.trigger_notifications(t, _transitions(t))


def status_notifications(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return outbox.status_notifications(t, _transitions(t))


def filed_notifications(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return outbox.filed_notifications(t, intake.file_complaints(t).result)


def compose_messages(spark: SparkSession, folder: str) -> DataFrame:
    return outbox.compose_messages(_t(spark, folder))


def nearest_worker(spark: SparkSession, folder: str) -> DataFrame:
    return dispatch.nearest_worker(_t(spark, folder))


def assign_workers(spark: SparkSession, folder: str) -> DataFrame:
    return dispatch.assign_workers(_t(spark, folder)).result


def auto_assign(spark: SparkSession, folder: str) -> DataFrame:
    return dispatch.auto_assign(_t(spark, folder)).result


def load_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the snapshot and publish it to a fresh folder under the checkpoint root."""
    ensure_checkpoint_dir(spark)
    return integrity.load_snapshot(spark, folder, scratch_path(spark, "snapshot")).result


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_references(_t(spark, folder)).result


def delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the wards whose exact name repeats a lower-numbered ward's, with every dependent row."""
    t = _t(spark, folder)
    return integrity.delete_cascade(t, integrity.duplicate_name_wards(t.ward)).result


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    return json_dump.export_json(_t(spark, folder).complaint)


def resolve_photos(spark: SparkSession, folder: str) -> DataFrame:
    return photos.resolve_photos(_t(spark, folder).complaint)


def complaint_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.complaint_receipts(_t(spark, folder))


def analytics_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.analytics_report(_t(spark, folder))


def sql_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL catalog over the folder's tables and run the ward report through it."""
    return catalog.all_wards_report(spark, _t(spark, folder))


def replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the folder's request log over its snapshot into a fresh folder under the checkpoint root."""
    ensure_checkpoint_dir(spark)
    return replay.replay_requests(spark, _t(spark, folder), scratch_path(spark, "replay")).result


def _stream_run(spark: SparkSession, label: str) -> str:
    ensure_checkpoint_dir(spark)
    return scratch_path(spark, label)


def stream_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Run the intake stream over the folder's request log to completion and return the stored filings."""
    from wardline.streaming import common, intake as st

    t = _t(spark, folder)
    return st.run_stream_intake(spark, common.table_stream(spark, folder, "api_request"), t,
                                _stream_run(spark, "stream-intake"))


def stream_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    from wardline.streaming import common, lifecycle as st

    t = _t(spark, folder)
    return st.run_stream_lifecycle(spark, common.table_stream(spark, folder, "api_request"), t,
                                   _stream_run(spark, "stream-lifecycle"))


def stream_ward_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle stream to a transitions sink, then the counts stream over that sink."""
    import os

    from wardline.streaming import common, lifecycle as sl, ward_counts as sw

    t = _t(spark, folder)
    run = _stream_run(spark, "stream-ward-counts")
    sl.run_stream_lifecycle(spark, common.table_stream(spark, folder, "api_request"), t, os.path.join(run, "lifecycle"))
    schema = spark.read.parquet(os.path.join(run, "lifecycle", "transitions")).drop("batch_id").schema
    transitions = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(
        os.path.join(run, "lifecycle", "transitions"))
    return sw.run_stream_ward_counts(spark, transitions, t, os.path.join(run, "counts"))


def stream_auto_assign(spark: SparkSession, folder: str) -> DataFrame:
    from wardline.streaming import common, dispatch as st

    t = _t(spark, folder)
    return st.run_stream_auto_assign(spark, common.table_stream(spark, folder, "api_request"), t,
                                     _stream_run(spark, "stream-auto-assign"))


def stream_outbox(spark: SparkSession, folder: str) -> DataFrame:
    from wardline.streaming import common, outbox as st

    t = _t(spark, folder)
    return st.run_stream_outbox(spark, common.table_stream(spark, folder, "notification"), t,
                                _stream_run(spark, "stream-outbox"))


def stream_mark_sent(spark: SparkSession, folder: str) -> DataFrame:
    """Match the folder's outbox with its mail server log, both read as streams, and return the confirmed notifications."""
    from wardline.streaming import common, delivery as st

    return st.run_stream_mark_sent(spark, common.table_stream(spark, folder, "notification"),
                                   common.table_stream(spark, folder, "mail_event"), _stream_run(spark, "stream-mark-sent"))


def backlog_aging(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.backlog_aging(_t(spark, folder))


def ward_material_costs(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ward_material_costs(_t(spark, folder))


def repeat_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return listings.repeat_complaints(_t(spark, folder))


def worker_workload(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.worker_workload(_t(spark, folder))


def ward_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ward_satisfaction(_t(spark, folder))


def status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return history.status_timeline(_t(spark, folder))


def backlog_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.backlog_history(_t(spark, folder))


def repair_sites(spark: SparkSession, folder: str) -> DataFrame:
    return sites.repair_sites(_t(spark, folder))


def failed_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return returns.failed_repairs(_t(spark, folder))


def misfiled_wards(spark: SparkSession, folder: str) -> DataFrame:
    return misfiled.misfiled_wards(_t(spark, folder))


def worker_routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.worker_routes(_t(spark, folder))


def merge_citizens(spark: SparkSession, folder: str) -> DataFrame:
    return citizens.merge_citizens(_t(spark, folder)).result


def open_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the open data to a new folder below the checkpoint folder and return what was written."""
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "open-data")
    open_data.open_data(_t(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)
