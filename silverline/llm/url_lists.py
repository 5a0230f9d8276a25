"""Judge every capture of a URL against the block-list entries in force when it was fetched.

A list is a log of dated entries that add or remove a host, or a host with
the start of a path. Each entry is in force until the next one for the same
value. An as-of join gives each capture the last entry before it, carried forward in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from silverline.llm.support import durable, shuffle_partitions, spread_lookup

HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"
PATH = r"^[^:]+://[^/?#]*([^?#]*)"


def url_values(url: Column) -> Column:
    """All values that would list a URL: its host and every parent domain, and the host with each start of the path."""
    host = F.lower(F.rtrim(F.regexp_extract(url, HOST, 1), F.lit(".")))
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.sequence(F.lit(0), F.size(folders)), lambda i: F.concat_ws("/", host, F.slice(folders, 1, i)))
    return F.when(host != "", F.array_distinct(F.concat(domains, starts))).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, value, valid_from, valid_to) from ``entries`` with list, value, action ("add" or "remove") and dated.

    Of entries with one time, a removal comes last. The end is exclusive, and
    NULL while an entry is still in force. Entries without value or date have no effect.
    """
    usable = entries.where(F.col("value").isNotNull() & F.col("dated").isNotNull() & F.col("action").isin("add", "remove"))
    # hosts are the same in any case, paths are not; empty parts of a path, as after a last slash, mean nothing
    folders = F.filter(F.split(F.regexp_extract("value", "(?s)/.*", 0), "/"), lambda s: s != "")
    host = F.lower(F.rtrim(F.substring_index("value", "/", 1), F.lit(".")))
    usable = usable.select("list", F.concat_ws("/", host, folders).alias("value"), "action", "dated").distinct()
    following = Window.partitionBy("list", "value").orderBy("dated", "action")
    usable = usable.withColumn("valid_to", F.lead("dated").over(following))
    return usable.where((F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("dated")))).select(
        "list", "value", F.col("dated").alias("valid_from"), "valid_to"
    )


def entries_in_force(asked: DataFrame, intervals: DataFrame) -> DataFrame:
    """(row, list, value) for each of ``asked`` (row, value, fetched) and each list with an interval of the value at that time.

    Intervals of one list and value don't overlap, so only the last one begun
    can be in force. It is carried forward within days, each of which starts
    with the interval begun last before it. A capture thus meets one interval per
    list, however long the history, and a busy value's day is shared by many tasks.
    """
    series = ["list", "value"]
    lists = intervals.groupBy("value").agg(F.collect_set("list").alias("lists"))
    listed = spread_lookup(asked, lists, ["value"], F.xxhash64("row"), "inner").select("row", "fetched", "value", F.explode("lists").alias("list"))
    salts = max(8, shuffle_partitions(asked.sparkSession))
    listed = durable(listed.withColumns({"day": F.date_trunc("day", "fetched"), "salt": F.pmod(F.xxhash64("row"), F.lit(salts))}))

    begun = intervals.select(*series, F.struct("valid_from", "valid_to").alias("interval"))
    in_days = begun.withColumn("day", F.date_trunc("day", "interval.valid_from"))
    days = listed.select(*series, "day").distinct()
    until = Window.partitionBy(*series).orderBy("time")
    before = begun.withColumn("time", F.col("interval.valid_from")).unionByName(days.withColumn("time", F.col("day")), allowMissingColumns=True)
    before = before.withColumn("interval", F.last("interval", ignorenulls=True).over(until)).where("day IS NOT NULL AND interval IS NOT NULL")
    known = before.select(*series, "day", "interval").union(in_days.select(*series, "day", "interval"))

    dealt = listed.select(*series, "day", "salt").distinct().join(known.hint("merge"), [*series, "day"])
    events = listed.withColumn("time", F.col("fetched")).unionByName(dealt.withColumn("time", F.col("interval.valid_from")), allowMissingColumns=True)
    carried = F.last("interval", ignorenulls=True).over(Window.partitionBy(*series, "day", "salt").orderBy("time"))
    met = events.withColumn("interval", carried).where("row IS NOT NULL AND interval IS NOT NULL")
    return met.where("interval.valid_to IS NULL OR fetched < interval.valid_to").select("row", *series)


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", fetched_col: str = "fetched") -> DataFrame:
    """One row per row of ``captures``: ``id_col``, url, fetched, blocked and matched (the "list:value" in force at the fetch).

    A URL without host, or a capture without time, matches nothing. Repeated
    rows each get a row; other columns are ignored.
    """
    rows = durable(captures.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(fetched_col).alias("fetched")))
    asked = rows.where(F.col("fetched").isNotNull()).select("row", "fetched", F.explode(url_values(F.col("url"))).alias("value"))
    met = entries_in_force(asked, validity_intervals(entries))
    met = met.groupBy("row").agg(F.array_sort(F.collect_set(F.concat_ws(":", "list", "value"))).alias("matched"))
    none = F.array().cast("array<string>")
    return rows.join(met.hint("merge"), "row", "left").select(
        F.col("id").alias(id_col), "url", "fetched", F.col("matched").isNotNull().alias("blocked"), F.coalesce("matched", none).alias("matched")
    )
