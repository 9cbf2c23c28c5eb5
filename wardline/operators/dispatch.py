"""Dispatch: the nearest available worker of a complaint's ward, manual assignment and auto-assignment.

Nearest-worker search never pairs every complaint with every worker of its
ward. Workers are placed on a grid whose cell size is fitted to each ward's
worker density; a complaint is compared only with workers in the 3x3 cells
around it (each worker is copied into its nine neighbouring cells, complaints
are never copied), and is settled once the best distance found is shorter than the
smallest distance any worker outside those cells could have. Unsettled
complaints retry on a grid twice as coarse. The answer is exactly the
brute-force one (smallest distance, ties to the lower worker_id).

Auto-assignment is sequential within a ward (each assignment removes a
worker), but wards are independent and a ward with k candidate workers can
assign at most k requests: every later valid request is rejected as
'no_worker' by a join, and only the first k per ward go through the greedy
pass, grouped by ward.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions import great_circle_km
from wardline.functions.geo import EARTH_RADIUS_KM
from wardline.operators.common import Outcome
from wardline.operators.intake import FORBIDDEN, INVALID_BODY, NOT_FOUND, _split, _v
from wardline.schema import ENDPOINT_POLICY, EP_ASSIGN, EP_AUTO_ASSIGN, SCHEMAS
from wardline.functions import body as B
from wardline.sources.requests import COMMAND_COLUMNS, commands_for, reason_chain, role_allowed, unique_by_key
from wardline.session import ensure_checkpoint_dir
from wardline.tables import Tables

NO_COORDINATES = "no_coordinates"
NO_WORKER = "no_worker"
UNKNOWN_WORKER = "unknown_worker"
UNAVAILABLE = "worker_unavailable"

# Distances within this many km of the settling bound are re-checked on a coarser grid.
SETTLE_MARGIN_KM = 1e-6
TOP_CELL_DEGREES = 360.0


def candidate_workers(worker: DataFrame) -> DataFrame:
    """Available workers with a ward and both base coordinates."""
    return worker.where(
        F.col("is_available") & F.col("ward_id").isNotNull()
        & F.col("base_latitude").isNotNull() & F.col("base_longitude").isNotNull()
    ).select("worker_id", "name", "ward_id", F.col("base_latitude").alias("wlat"), F.col("base_longitude").alias("wlon"))


def _sites(cands: DataFrame) -> DataFrame:
    # Workers at identical coordinates tie on distance, so only the lowest id can win.
    return cands.groupBy("ward_id", "wlat", "wlon").agg(F.min(F.struct("worker_id", "name")).alias("_w")).select(
        "ward_id", "wlat", "wlon", "_w.worker_id", "_w.name"
    )


def _grid_stats(sites: DataFrame, spread: float = 1.5) -> DataFrame:
    """Per ward: starting cell size (degrees) and the longitude the grid is centred on.

    The cell is fitted to the middle nine tenths of the ward's sites in each direction, so
    that one of their cells contains about ``spread``**2 of them. A few sites far off, such
    as those stored at (0, 0), don't widen it; whatever lies near them settles on a coarser level.
    """
    ends = [0.05, 0.5, 0.95]
    s = sites.groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("wlat", ends).alias("_la"), F.percentile_approx("wlon", ends).alias("_lo"))
    area = (F.col("_la")[2] - F.col("_la")[0] + F.lit(1e-3)) * (F.col("_lo")[2] - F.col("_lo")[0] + F.lit(1e-3))
    return s.select(
        "ward_id", F.greatest(F.lit(spread) * F.sqrt(area / F.col("_n")), F.lit(1e-4)).alias("cell0"),
        F.col("_lo")[1].alias("center"),
    )


def _rotated(lon: Column) -> Column:
    return F.pmod(lon - F.col("center") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def _settle_bound_km(lat: Column, cell: Column) -> Column:
    """Smallest distance (km) from a point to anything outside the 3x3 cells around it.

    Outside means at least one cell away in latitude (so at least ``cell``
    degrees of latitude) or in longitude (at least ``cell`` degrees), which on
    the sphere is at least min(c, 2 asin(sqrt(cos(lat) cos(|lat| + c)) sin(c / 2))).
    """
    c = F.radians(F.least(cell, F.lit(180.0)))
    phi = F.radians(lat)
    far = F.least(F.abs(phi) + c, F.lit(math.pi / 2))
    inner = F.sqrt(F.greatest(F.cos(phi) * F.cos(far), F.lit(0.0))) * F.sin(c / F.lit(2.0))
    lon_bound = F.lit(2.0) * F.asin(F.least(inner, F.lit(1.0)))
    return F.lit(EARTH_RADIUS_KM) * F.least(c, lon_bound)


def nearest_among(points: DataFrame, cands: DataFrame) -> DataFrame:
    """Exact nearest candidate of the same ward for each point.

    ``points``: (pid, ward_id, lat, lon); ``cands``: (worker_id, name, ward_id, wlat, wlon).
    Returns (pid, worker_id, name, distance_km) for points whose ward has a
    candidate. Each level's judgements are checkpointed, so the plan stays short
    however many levels run and no level is computed twice.
    """
    ensure_checkpoint_dir(points.sparkSession)
    sites = _sites(cands)
    stats = _grid_stats(sites)
    todo = points.where(F.col("pid").isNotNull()).join(stats, "ward_id")
    site_grid = sites.join(stats, "ward_id")
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    results: list[DataFrame] = []
    pending: DataFrame | None = None
    for level in itertools.count():
        scale = float(4**level)
        cur = todo if pending is None else pending.join(stats, "ward_id")
        cell = F.col("cell0") * F.lit(scale)
        final = cell >= F.lit(TOP_CELL_DEGREES)
        p = cur.select(
            "pid", "ward_id", "lat", "lon", cell.alias("cell"), final.alias("final"),
            F.floor(F.col("lat") / cell).alias("ci"), F.floor(_rotated(F.col("lon")) / cell).alias("cj"),
        )
        # Sites (far fewer than complaints) are copied into the 3x3 cells around them,
        # so each complaint meets them through its own cell without being copied.
        s = site_grid.select(
            "ward_id", "worker_id", "name", "wlat", "wlon",
            F.floor(F.col("wlat") / cell).alias("si"), F.floor(_rotated(F.col("wlon")) / cell).alias("sj"),
        ).withColumn("di", F.explode(offsets)).withColumn("dj", F.explode(offsets)).groupBy(
            "ward_id", (F.col("si") + F.col("di")).alias("ci"), (F.col("sj") + F.col("dj")).alias("cj"),
        ).agg(F.collect_list(F.struct("wlat", "wlon", "worker_id", "name")).alias("around"))
        # The distances to a cell's sites are compared within the complaint's row: no pair is ever a row of its own.
        nearest = F.array_min(F.transform("around", lambda w: F.struct(
            great_circle_km(F.col("lat"), F.col("lon"), w.wlat, w.wlon).alias("d"), w.worker_id.alias("worker_id"), w["name"].alias("name"))))
        judged = p.join(s, ["ward_id", "ci", "cj"], "left").withColumn("b", nearest)
        crosses = ((F.col("cj") - F.lit(1)) * F.col("cell") < F.lit(-180.0)) | (
            (F.col("cj") + F.lit(2)) * F.col("cell") > F.lit(180.0))
        settled = F.col("final") | (~crosses & (F.col("b.d") < _settle_bound_km(F.col("lat"), F.col("cell")) - F.lit(SETTLE_MARGIN_KM)))
        # Each level is written once: its settled rows feed the result and the rest
        # the next level, and the next plan starts from stored rows.
        ok = F.coalesce(F.col("b").isNotNull() & settled, F.lit(False))
        judged = judged.withColumn("_ok", ok).select("pid", "ward_id", "lat", "lon", "b", "_ok").checkpoint(eager=True)
        results.append(judged.where("_ok").select("pid", "b.worker_id", "b.name", F.col("b.d").alias("distance_km")))
        pending = judged.where(~F.col("_ok")).select("pid", "ward_id", "lat", "lon")
        if pending.isEmpty():
            break
        if scale * 1e-4 >= TOP_CELL_DEGREES:
            break  # every ward's cell held the whole globe, so what is left has no coordinates
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def nearest_worker(t: Tables) -> DataFrame:
    """For every located complaint (coordinates non-null and non-zero), the closest available worker of its ward."""
    c = t.complaint.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    ).select(F.col("complaint_id").alias("pid"), "ward_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    best = nearest_among(c, candidate_workers(t.worker))
    return best.select(
        F.col("pid").alias("complaint_id"), "worker_id", F.col("name").alias("worker_name"),
        F.round("distance_km", 2).alias("distance_km"),
    )


def manual_requests(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Requests that give a known complaint a known worker (``worker_id``, ``_avail``, ``_worker_ward``), and the rejected."""
    cmds = commands_for(t, EP_ASSIGN)
    known = unique_by_key(t.complaint, "complaint_id", ["status"]).select(
        F.col("complaint_id").alias("_cid"), F.lit(True).alias("_found"))
    workers = unique_by_key(t.worker, "worker_id", ["is_available", "ward_id"]).select(
        F.col("worker_id").alias("_wid"), F.col("is_available").alias("_avail"), F.col("ward_id").alias("_worker_ward"))
    wid = B.get(_v(), "worker_id", "long")
    cmds = cmds.join(known, F.col("path_id") == F.col("_cid"), "left").join(workers, wid == F.col("_wid"), "left")
    reason = reason_chain(
        (~role_allowed(F.col("role"), ENDPOINT_POLICY[EP_ASSIGN]), FORBIDDEN),
        (~B.is_object(_v()) | ~B.is_integer(_v(), "worker_id"), INVALID_BODY),
        (F.col("_found").isNull(), NOT_FOUND),
        (F.col("_wid").isNull(), UNKNOWN_WORKER),
    )
    ok, rejected = _split(cmds, reason)
    return ok.withColumn("worker_id", wid), rejected


def assign_workers(t: Tables) -> Outcome:
    """Manual assignments in request order: the worker must exist and be available, and then becomes busy.

    Per worker only the earliest otherwise-valid request can succeed (and only
    if the worker was stored as available); a complaint keeps the worker of its
    latest accepted request. No ward or status check; replaced workers stay busy.
    """
    ok, rejected = manual_requests(t)
    first = ok.groupBy("worker_id").agg(F.min("seq").alias("_first"))
    ranked = ok.join(first, "worker_id")
    wins = F.coalesce(F.col("_avail"), F.lit(False)) & (F.col("seq") == F.col("_first"))
    accepted = ranked.where(wins)
    busy = ranked.where(~wins).select(*COMMAND_COLUMNS, F.lit(UNAVAILABLE).alias("reason"))
    latest = accepted.groupBy(F.col("path_id").alias("complaint_id")).agg(
        F.max_by(F.struct(F.col("seq").alias("request_id"), "worker_id"), F.col("seq")).alias("w")
    ).select("complaint_id", "w.request_id", "w.worker_id")
    complaint = _set_complaint_worker(t.complaint, latest.select("complaint_id", "worker_id"), None)
    worker = _set_unavailable(t.worker, accepted.select("worker_id"))
    return Outcome(latest, rejected.unionByName(busy), {"complaint": complaint, "worker": worker})


def _set_complaint_worker(complaint: DataFrame, patch: DataFrame, status: str | None) -> DataFrame:
    p = patch.select(F.col("complaint_id").alias("_k"), F.col("worker_id").alias("_w"))
    j = complaint.join(p, complaint["complaint_id"] == p["_k"], "left")
    hit = F.col("_k").isNotNull()
    cols = []
    for c in SCHEMAS["complaint"].fieldNames():
        if c == "worker_id":
            cols.append(F.when(hit, F.col("_w")).otherwise(F.col("worker_id")).alias(c))
        elif c == "status" and status is not None:
            cols.append(F.when(hit, F.lit(status)).otherwise(F.col("status")).alias(c))
        elif c == "resolved_at" and status is not None and status != "resolved":
            cols.append(F.when(~hit, F.col("resolved_at")).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def _set_unavailable(worker: DataFrame, ids: DataFrame) -> DataFrame:
    p = ids.select(F.col("worker_id").alias("_k")).distinct()
    j = worker.join(p, worker["worker_id"] == p["_k"], "left")
    cols = [F.when(F.col("_k").isNotNull(), F.lit(False)).otherwise(F.col("is_available")).alias(c)
            if c == "is_available" else F.col(c) for c in SCHEMAS["worker"].fieldNames()]
    return j.select(*cols)


GREEDY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("complaint_id", T.LongType()),
    T.StructField("worker_id", T.LongType()),
])


def _make_dispatch():
    # Built in a closure so Spark ships the functions by value to Python workers,
    # which need not have this package installed.
    radius = EARTH_RADIUS_KM

    def roster(ids, lat, lon, free):
        """The workers of a ward in worker_id order, with each site as a point on the unit sphere."""
        order = np.argsort(np.asarray(ids, dtype=np.int64), kind="stable")
        la, lo = (np.radians(np.asarray(x, dtype=float)[order]) for x in (lat, lon))
        site = np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=1)
        return {"id": np.asarray(ids, dtype=np.int64)[order], "lat": la, "lon": lo, "site": site,
                "placed": np.isfinite(la) & np.isfinite(lo), "free": np.asarray(free, dtype=bool)[order]}

    def nearest(ward, lat, lon):
        """Row of the nearest free worker, ties to the lower id; -1 if none is free.

        One product with the sites finds the few that can be nearest; the exact distance decides among those.
        """
        la, lo = math.radians(lat), math.radians(lon)
        point = np.array([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)])
        cosine = np.where(ward["free"] & ward["placed"], ward["site"] @ point, -np.inf)
        if not len(cosine) or cosine.max() == -np.inf:
            return -1
        near = np.flatnonzero(cosine >= cosine.max() - 1e-12)
        wlat, wlon = ward["lat"][near], ward["lon"][near]
        x = np.cos(la) * np.cos(wlat) * np.cos(wlon - lo) + np.sin(la) * np.sin(wlat)
        return int(near[np.argmin(radius * np.arccos(np.clip(x, -1.0, 1.0)))])

    def greedy_assign(commands: pd.DataFrame, workers: pd.DataFrame) -> pd.DataFrame:
        """Assign, in seq order, each command the nearest remaining worker (ties to the lower id).

        ``commands``: seq, complaint_id, lat, lon. ``workers``: worker_id, wlat, wlon. Both come from one ward.
        """
        ward = roster(workers["worker_id"], workers["wlat"], workers["wlon"], np.ones(len(workers), dtype=bool))
        out = []
        for seq, cid, lat, lon in commands.sort_values("seq")[["seq", "complaint_id", "lat", "lon"]].itertuples(index=False):
            pick = nearest(ward, lat, lon)
            if pick < 0:
                break
            ward["free"][pick] = False
            out.append((int(seq), int(cid), int(ward["id"][pick])))
        return pd.DataFrame(out, columns=["seq", "complaint_id", "worker_id"]).astype("int64")

    def per_ward(key, commands: pd.DataFrame, workers: pd.DataFrame) -> pd.DataFrame:
        return greedy_assign(commands, workers)

    def replay_wards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Step through rows sorted by ward and seq, each ward's workers and complaints first (see ``WARD_EVENTS``)."""
        ward_id, hired, ward, complaints = None, [], None, {}
        for batch in batches:
            out = []
            for its_ward, seq, kind, complaint, worker, lat, lon, free, status in zip(*(c.to_pylist() for c in batch.columns)):
                if its_ward != ward_id:
                    ward_id, hired, ward, complaints = its_ward, [], None, {}
                if kind == WORKER:
                    hired.append((worker, math.nan if lat is None else lat, math.nan if lon is None else lon, free))
                    continue
                if kind == COMPLAINT:
                    complaints[complaint] = status, worker
                    continue
                if ward is None:
                    ward = roster(*(zip(*hired) if hired else ([], [], [], [])))
                    row = {w: i for i, w in enumerate(ward["id"].tolist())}
                old_status, holds = complaints.get(complaint, (None, None))
                if kind == ELSEWHERE:
                    complaints[complaint] = status or old_status, worker
                    continue
                if kind == STATUS:
                    complaints[complaint] = status, holds
                    if status == old_status or status != "resolved":
                        continue
                    worker = holds
                pick = nearest(ward, lat, lon) if kind == NEAREST else row.get(worker, -1)
                if pick < 0:
                    continue
                if kind in (FREED, STATUS):
                    ward["free"][pick] = True
                elif ward["free"][pick]:
                    ward["free"][pick] = False
                    worker = int(ward["id"][pick])
                    complaints[complaint] = "in_progress" if kind == NEAREST else old_status, worker
                    out.append({"seq": seq, "complaint_id": complaint, "worker_id": worker})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([(c, pa.int64()) for c in ("seq", "complaint_id", "worker_id")]))

    return greedy_assign, per_ward, replay_wards


# What can happen in a ward: a worker it has at the start, a worker who becomes available, a
# request for a certain worker and one for the nearest; a complaint as it is at the start, with its status and
# worker, a request to change its status, and a worker of another ward given to it.
WORKER, FREED, CHOSEN, NEAREST, COMPLAINT, STATUS, ELSEWHERE = range(7)
WARD_EVENTS = ("ward_id", "seq", "kind", "complaint_id", "worker_id", "lat", "lon", "free", "status")

greedy_assign, _greedy_group, _replay_wards = _make_dispatch()


def assign_in_order(events: DataFrame) -> DataFrame:
    """The requests that get a worker, with that worker: seq, complaint_id and worker_id.

    ``events`` has the columns ``WARD_EVENTS``; the ward is that of the worker, or of the complaint for a
    request for the nearest one. Resolving a complaint frees the worker it has at that moment. A ward's events are
    sequential by nature and pass through one task as a stream, which holds no more than the ward's workers and the status and worker of its
    complaints.
    """
    return (events.select(*WARD_EVENTS).repartition("ward_id").sortWithinPartitions("ward_id", "seq")
            .mapInArrow(_replay_wards, GREEDY_SCHEMA))


def auto_requests(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Auto-assign requests for a known complaint with coordinates (``_ward``, ``lat``, ``lon``, ``_status``), and the rejected."""
    cmds = commands_for(t, EP_AUTO_ASSIGN)
    place = unique_by_key(t.complaint, "complaint_id", ["ward_id", "latitude", "longitude", "status"]).select(
        F.col("complaint_id").alias("_cid"), F.col("ward_id").alias("_ward"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), F.col("status").alias("_status"),
    )
    cmds = cmds.join(place, F.col("path_id") == F.col("_cid"), "left")
    no_coords = F.col("lat").isNull() | F.col("lon").isNull() | (F.col("lat") == 0) | (F.col("lon") == 0)
    reason = reason_chain(
        (~role_allowed(F.col("role"), ENDPOINT_POLICY[EP_AUTO_ASSIGN]), FORBIDDEN),
        (F.col("_cid").isNull(), NOT_FOUND),
        (no_coords, NO_COORDINATES),
    )
    return _split(cmds, reason)


def auto_assign(t: Tables) -> Outcome:
    """Dispatch the nearest available worker of the complaint's ward to each auto-assign request, in order."""
    valid, rejected = auto_requests(t)
    cands = candidate_workers(t.worker)
    per_ward = cands.groupBy("ward_id").agg(F.count(F.lit(1)).alias("_k"))
    cap = per_ward.agg(F.max("_k")).first()[0] or 0
    # The first ``cap`` requests of each ward by seq: a literal limit lets Spark cut each
    # group map-side before the shuffle, so a busy ward ships at most cap rows per task.
    order = Window.partitionBy("_ward").orderBy("seq")
    head = valid.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.lit(cap))
    head = head.join(per_ward.withColumnRenamed("ward_id", "_ward"), "_ward").where(F.col("_rank") <= F.col("_k"))
    picked = head.select(F.col("_ward").alias("ward_id"), "seq", F.col("path_id").alias("complaint_id"), "lat", "lon")
    assigned = picked.groupBy("ward_id").cogroup(cands.select("ward_id", "worker_id", "wlat", "wlon").groupBy("ward_id")).applyInPandas(
        _greedy_group, GREEDY_SCHEMA
    )
    chosen = assigned.join(cands.select("worker_id", "name", "wlat", "wlon"), "worker_id").join(
        valid.select("seq", "lat", "lon"), "seq"
    )
    result = chosen.select(
        F.col("seq").alias("request_id"), "complaint_id", "worker_id", F.col("name").alias("worker_name"),
        F.round(great_circle_km(F.col("lat"), F.col("lon"), F.col("wlat"), F.col("wlon")), 2).alias("distance_km"),
    )
    none_left = valid.join(assigned.select("seq"), "seq", "left_anti").select(*COMMAND_COLUMNS, F.lit(NO_WORKER).alias("reason"))
    latest = assigned.groupBy("complaint_id").agg(F.max_by("worker_id", "seq").alias("worker_id"))
    complaint = _set_complaint_worker(t.complaint, latest, "in_progress")
    worker = _set_unavailable(t.worker, assigned.select("worker_id"))
    first = assigned.groupBy("complaint_id").agg(F.min("seq").alias("seq"))
    stored = valid.select("seq", "ts", F.col("_status").alias("old_status"))
    transitions = first.join(stored, "seq").where(
        ~F.col("old_status").eqNullSafe(F.lit("in_progress"))
    ).select("complaint_id", "seq", "ts", "old_status", F.lit("in_progress").alias("new_status"),
             F.lit(None).cast("string").alias("changed_by"))
    from wardline.operators import lifecycle, outbox

    tables = {"complaint": complaint, "worker": worker, "transitions": transitions}
    if t.has("complaint_log"):
        log_rows = lifecycle.derive_audit_log(t, transitions)
        tables["complaint_log"] = t.complaint_log.select(*SCHEMAS["complaint_log"].fieldNames()).unionByName(log_rows)
    if t.has("notification") and t.has("complaint"):
        notes = outbox.trigger_notifications(t, transitions).withColumn("_order", F.col("seq"))
        tables["notification"] = outbox.append_notifications(t, notes, "_order")
    return Outcome(result, rejected.unionByName(none_left), tables)


# Reference SQL (DuckDB dialect): brute-force nearest worker over every pair of
# a ward, and manual assignment; tests compare the Spark jobs with it.
NEAREST_WORKER_SQL = """
WITH c AS (SELECT complaint_id, ward_id, latitude AS la, longitude AS lo FROM complaint
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0),
w AS (SELECT worker_id, name, ward_id, base_latitude AS wa, base_longitude AS wo FROM worker
      WHERE is_available AND ward_id IS NOT NULL AND base_latitude IS NOT NULL AND base_longitude IS NOT NULL),
p AS (SELECT c.complaint_id, w.worker_id, w.name,
             6371 * acos(greatest(-1.0, least(1.0, cos(radians(c.la)) * cos(radians(w.wa)) * cos(radians(w.wo) - radians(c.lo))
                                              + sin(radians(c.la)) * sin(radians(w.wa))))) AS d
      FROM c JOIN w ON c.ward_id = w.ward_id)
SELECT complaint_id, worker_id, name AS worker_name, round(d, 2) AS distance_km FROM p
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY d, worker_id) = 1
"""

ASSIGN_WORKERS_SQL = """
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, user_id, path_id,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS b
    FROM api_request WHERE endpoint = 'PATCH /complaints/{id}/worker' ORDER BY request_id),
u AS (SELECT DISTINCT ON (user_id) user_id, role FROM app_user WHERE user_id IS NOT NULL
      ORDER BY user_id, role, officer_id, citizen_id),
ws AS (SELECT DISTINCT ON (worker_id) worker_id, is_available FROM worker WHERE worker_id IS NOT NULL
       ORDER BY worker_id, is_available),
d AS (SELECT r.*, CAST(b->>'worker_id' AS BIGINT) AS wid, CASE
    WHEN coalesce(u.role, '') NOT IN ('officer', 'admin') THEN 'forbidden'
    WHEN b IS NULL OR coalesce(json_type(b, '$.worker_id'), '') NOT IN ('UBIGINT', 'BIGINT') THEN 'invalid_body'
    WHEN r.path_id IS NULL OR r.path_id NOT IN (SELECT complaint_id FROM complaint WHERE complaint_id IS NOT NULL)
      THEN 'not_found'
    WHEN CAST(b->>'worker_id' AS BIGINT) NOT IN (SELECT worker_id FROM ws) THEN 'unknown_worker' END AS reason
    FROM r LEFT JOIN u ON r.user_id = u.user_id),
ok AS (SELECT d.*, ws.is_available, min(d.request_id) OVER (PARTITION BY d.wid) AS first_request
       FROM d JOIN ws ON d.wid = ws.worker_id WHERE d.reason IS NULL),
acc AS (SELECT * FROM ok WHERE coalesce(is_available, false) AND request_id = first_request)
SELECT path_id AS complaint_id, max(request_id) AS request_id, arg_max(wid, request_id) AS worker_id
FROM acc GROUP BY path_id
"""
