"""One record per citizen: signups under a phone number that is already registered in another spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.common import Outcome
from wardline.operators.intake import register_citizens
from wardline.schema import SCHEMAS
from wardline.tables import Tables

COUNTRY_CODE = "91"


def phone_number(phone: Column) -> Column:
    """The digits of a phone number without the country code; null if there are none."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    coded = (F.length(digits) == 12) & digits.startswith(COUNTRY_CODE)
    return F.nullif(F.when(coded, F.substring(digits, 3, 10)).otherwise(digits), F.lit(""))


def merge_citizens(t: Tables) -> Outcome:
    """Merge citizens with the same phone number into the one with the lowest id.

    Looks at the stored citizens and the accepted signups of the request log. ``result`` has one row per merged
    citizen: citizen_id, the kept_id it goes into and its phone as written. ``tables`` are the citizen table without
    the merged rows, and the complaints, notifications and accounts with their references moved to the kept citizen.
    """
    everyone = register_citizens(t).tables["citizen"]
    people = (everyone.where(F.col("citizen_id").isNotNull()).groupBy("citizen_id").agg(F.min("phone").alias("phone"))
              .withColumn("_number", phone_number(F.col("phone"))))
    # Only numbers with several citizens meet the citizens again.
    shared = people.where(F.col("_number").isNotNull()).groupBy("_number").agg(
        F.min("citizen_id").alias("kept_id"), F.max("citizen_id").alias("_last")).where(F.col("kept_id") < F.col("_last"))
    merged = people.join(shared, "_number").where(F.col("citizen_id") > F.col("kept_id")).select("citizen_id", "kept_id", "phone")
    moves = merged.select(F.col("citizen_id").alias("_from"), F.col("kept_id").alias("_to"))

    def moved(name: str) -> DataFrame:
        joined = t[name].join(moves, F.col("citizen_id") == F.col("_from"), "left")
        return joined.withColumn("citizen_id", F.coalesce("_to", "citizen_id")).select(*SCHEMAS[name].fieldNames())

    left = everyone.join(moves, F.col("citizen_id") == F.col("_from"), "left_anti")
    return Outcome(merged, None, {"citizen": left, **{n: moved(n) for n in ("complaint", "notification", "app_user")}})


# Reference SQL (DuckDB dialect) for the stored citizens alone, without signups.
MERGED_STORED_CITIZENS_SQL = """
WITH d AS (SELECT citizen_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM citizen),
     n AS (SELECT citizen_id, phone, CASE WHEN length(digits) = 12 AND digits LIKE '91%' THEN digits[3:] ELSE digits END AS number FROM d),
     k AS (SELECT *, min(citizen_id) OVER (PARTITION BY number) AS kept_id FROM n WHERE number <> '')
SELECT citizen_id, kept_id, phone FROM k WHERE citizen_id <> kept_id
"""
