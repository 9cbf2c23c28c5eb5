"""Checking page captures against block lists as they stood when each page was fetched.

Lists change: domains are added and taken off again. Each change becomes the start of an
interval, and a capture is judged by the intervals that hold its fetch time. Everything runs
in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port or a final dot; null if it has none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into intervals: list_name, domain, valid_from and valid_to (exclusive).

    ``entries`` has list_name, domain, action (add or remove) and listed_at. An addition holds
    until the next entry of the same list and domain, for ever if there is none. Of entries
    at the same time a removal counts last. Rows with a null in any column, other actions
    and repeated rows have no effect.
    """
    clean = (entries.select("list_name", F.lower(F.trim("domain")).alias("domain"), F.lower("action").alias("action"),
                            F.col("listed_at").cast("timestamp").alias("listed_at"))
             .dropna().filter(F.col("action").isin("add", "remove")).distinct())
    order = Window.partitionBy("list_name", "domain").orderBy("listed_at", "action")
    return (clean.withColumn("valid_to", F.lead("listed_at").over(order))
            .filter((F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("listed_at"))))
            .select("list_name", "domain", F.col("listed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the list entries active at its fetch time.

    ``captures`` has page_id, url and fetched_at; other columns are ignored. Returns one row
    per capture: page_id, host, fetched_at, blocked, and ``lists``, the sorted names of the lists
    that had its host or a parent domain. A capture without a host or fetch time is on no list.

    The domains of each distinct host are looked up once, so a host with very many captures
    adds no more to that join than a rare one.
    """
    seen = captures.select("page_id", host_of(F.col("url")).alias("host"),
                           F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = seen.filter("host is not null").select("host").distinct().select("host", F.explode(domains).alias("domain"))
    listed = (hosts.join(validity_intervals(entries), "domain").groupBy("host")
              .agg(F.collect_list(F.struct("list_name", "valid_from", "valid_to")).alias("entries")))
    active = F.filter("entries", lambda e: (e.valid_from <= F.col("fetched_at"))
                      & (e.valid_to.isNull() | (F.col("fetched_at") < e.valid_to)))
    names = F.coalesce(F.array_sort(F.array_distinct(F.transform(active, lambda e: e.list_name))),
                       F.array().cast("array<string>"))
    return (seen.join(listed, "host", "left").withColumn("lists", names)
            .select("page_id", "host", "fetched_at", (F.size("lists") > 0).alias("blocked"), "lists"))
