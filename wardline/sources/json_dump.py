"""JSON records of complaints: export with timestamps as text, and typed reading of array dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import timestamp_text
from wardline.functions.ids import assign_ids
from wardline.schema import SCHEMAS

# Timestamp text with a numeric offset, fraction optional: '2026-03-27 13:52:15.128045+00:00'.
DUMP_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX"

RECORD_START = '{"complaint_id"'


def _offset_text(ts, offset: str):
    """Timestamp text at a fixed offset such as '+05:30' (same instant, other wall clock)."""
    sign = -1 if offset.startswith("-") else 1
    hh, mm = offset[1:].split(":")
    minutes = sign * (int(hh) * 60 + int(mm))
    local = ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    whole = F.date_format(local, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(local, "SSSSSS")
    return F.when(ts.isNotNull(), F.concat(
        whole, F.when(frac == "000000", F.lit("")).otherwise(F.concat(F.lit("."), frac)), F.lit(offset)))


def complaint_records(complaint: DataFrame, offset: str = "+00:00") -> DataFrame:
    """(complaint_id, json): every column as a key, nulls as JSON null, timestamps as text at ``offset``."""
    cols = []
    for f in SCHEMAS["complaint"].fields:
        if f.name in ("filed_at", "resolved_at"):
            text = timestamp_text(F.col(f.name)) if offset == "+00:00" else _offset_text(F.col(f.name), offset)
            cols.append(text.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return complaint.select(
        "complaint_id", F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json")
    )


def export_json(complaint: DataFrame) -> DataFrame:
    """One JSON record per complaint (see :func:`complaint_records`)."""
    return complaint_records(complaint)


def write_json_records(records: DataFrame, path: str) -> None:
    """Write the ``json`` column as JSON-lines text files, one record per line."""
    records.select("json").write.text(path)


def write_json_dump(complaint: DataFrame, path: str, rows_per_file: int = 50_000, offset: str = "+00:00") -> None:
    """Write complaints as dump files: each file holds one JSON array on a single line.

    Rows are cut into groups of ``rows_per_file`` in complaint_id order,
    so no group grows with the table; each group becomes one line in its own
    partition folder.
    """
    recs = complaint_records(complaint, offset)
    numbered = assign_ids(recs, "complaint_id", "nth")
    arrays = numbered.groupBy(F.floor((F.col("nth") - 1) / rows_per_file).alias("part")).agg(
        F.concat(F.lit("["), F.array_join(F.collect_list("json"), ","), F.lit("]")).alias("value")
    )
    arrays.repartition("part").write.partitionBy("part").text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text of dump files, cut where each record starts.

    Quotes inside JSON text are escaped, so ``RECORD_START`` occurs nowhere else, whatever brackets a description holds. Spark
    can therefore give byte ranges of one long line to several tasks.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", RECORD_START).text(path)
    end = F.col("value").rlike
    kind = (F.when(end(r"^\s*\[\s*$"), "opened").when(end(r"^\s*\[\s*\]\s*$"), "empty")
            .when(end(r"\}\s*,\s*$"), "record").when(end(r"\}\s*\]\s*$"), "last").otherwise("malformed"))
    return text.select("value", F.input_file_name().alias("file"), kind.alias("kind"))


def read_json_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read dump files (one JSON array of complaints per file, complaint_id first) into the typed complaint table.

    Offsets in timestamp text are honoured (the same instant is stored), JSON nulls stay null, and a malformed or
    truncated file fails the read instead of being dropped. A file is read by as many tasks as its size asks for.
    """
    pieces = _pieces(spark, path)
    number = lambda kind: F.count_if(F.col("kind") == kind)
    whole = (number("malformed") == 0) & (number("opened") == number("last")) & (number("opened") + number("empty") == 1)
    broken = pieces.groupBy("file").agg(whole.alias("whole")).where(~F.col("whole")).select(F.min("file")).scalar()
    sound = F.when(broken.isNotNull(), F.raise_error(F.concat(F.lit("not one JSON array of complaints: "), broken)).cast("boolean"))
    records = pieces.where(F.coalesce(sound, F.lit(True)) & F.col("kind").isin("record", "last"))
    text = F.concat(F.lit(RECORD_START), F.regexp_replace("value", r"\s*[,\]]\s*$", ""))
    options = {"mode": "FAILFAST", "timestampFormat": DUMP_TIMESTAMP_FORMAT}
    return records.select(F.from_json(text, SCHEMAS["complaint"], options).alias("r")).select("r.*")
