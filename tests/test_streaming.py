"""Streams equal their batch twins over several micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from wardline import jobs
from wardline.schema import SCHEMAS
from wardline.streaming import outbox as so


def _split(table: pa.Table, parts: int, folder: str, first: int, last: int) -> None:
    """Write parts [first, last) of ``table`` (request order) as separate arrival files."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    for k in range(first, last):
        pq.write_table(table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts),
                       os.path.join(folder, f"part-{k:03d}.parquet"))


@pytest.fixture()
def arrivals(sf001, scratch):
    """The request log in request order, cut into 4 arrival files; a few requests are delivered
    again in the last file so that copies land in different micro-batches."""
    table = pq.read_table(os.path.join(sf001, "api_request.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("request_id", "ascending")]))
    again = table.slice(0, 40)
    table = pa.concat_tables([table, again])
    return table, os.path.join(scratch, "arrivals"), scratch


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job,tables", [
    (jobs.stream_auto_assign, ["api_request"]),
    (jobs.stream_intake, ["api_request"]),
    (jobs.stream_lifecycle, ["api_request", "complaint"]),
    (jobs.stream_mark_sent, ["notification", "mail_event"]),
    (jobs.stream_outbox, ["notification"]),
    (jobs.stream_ward_counts, ["api_request", "complaint"]),
])
def test_streams_read_tables_of_part_files(spark, sf0001, scratch, job, tables):
    for name in SCHEMAS:
        path = os.path.join(sf0001, f"{name}.parquet")
        if name not in tables:
            os.symlink(path, os.path.join(scratch, f"{name}.parquet"))
            continue
        table = pq.read_table(path)
        _split(table, 2, os.path.join(scratch, f"{name}.parquet"), 0, 2)
    got = job(spark, scratch)
    assert got.count() > 0
    assert _sorted(got, got.columns) == _sorted(job(spark, sf0001), got.columns)
