"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is turned round, ``blog.example.net`` into ``net.example.blog.``, so a
rule for a host covers it and its subdomains as one interval of sorted keys.
These intervals nest. URLs and interval ends are range-partitioned and sorted
together, and a sweep over each partition keeps a stack: for every depth of
host, the rules whose interval is open there. An interval that spans several
partitions is opened again at the start of each. A URL takes, of the open rules
whose path starts its own path, the one with the longest host, then the longest
path; without one it is allowed.

URLs sort by host, path and hash, so the URLs of one host can spread over many
partitions. Each distinct (host, path) is looked up as often as it occurs.

A null URL, and one without ``://``, has an empty host and path and matches no
rule. Rules with a null host, path or action are ignored; of equal rules with
different actions, ``block`` holds. Repeated rows are judged one by one. Empty
tables give an empty result, or allow everything. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinrows.session import stored

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLOSE, OPEN, URL = 0, 1, 2


def lower_ascii(text: Column) -> Column:
    return F.translate(text, A_TO_Z, A_TO_Z.lower())


def host_of(url: Column) -> Column:
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, id: str = "page_id", url: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has the columns host, path and action, ``allow`` or ``block``.
    """
    asked = pages.select(F.col(id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).select(
        F.lit(URL).alias("kind"), reversed_host(F.col("host")).alias("key"), "path", F.xxhash64("id").alias("mix"), "id", "host"
    )
    one_rule = F.struct(F.length("path").alias("length"), "path", "action")
    hosts = (
        rules.where("host is not null and path is not null and action is not null")
        .groupBy(lower_ascii(F.col("host")).alias("host"), "path")
        .agg(F.max("action").alias("action"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(one_rule), asc=False).alias("rules"))
        .select("host", "rules", reversed_host(F.col("host")).alias("key"), F.size(F.split("host", r"\.")).alias("depth"))
    )
    hosts = stored(hosts, "url-rules")
    depths = [r["depth"] for r in hosts.select("depth").distinct().orderBy(F.desc("depth")).collect()]
    opened = hosts.select(F.lit(OPEN).alias("kind"), "key", "depth", "host", "rules")
    # "." sorts right before "/", so this is the end of all keys that start with the host's.
    ends = F.concat(F.expr("substr(key, 1, length(key) - 1)"), F.lit("/"))
    closed = hosts.select(F.lit(CLOSE).alias("kind"), ends.alias("key"), "depth", "host")
    events = asked.unionByName(opened, allowMissingColumns=True).unionByName(closed, allowMissingColumns=True)
    dealt = events.repartitionByRange("key", "kind", "path", "mix").withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "url-sweep")

    spans = dealt.where(F.col("kind") != URL).groupBy("host").agg(F.min("part").alias("from"), F.max("part").alias("to"))
    again = spans.where(F.col("to") > F.col("from")).select("host", F.explode(F.sequence(F.col("from") + 1, "to")).alias("part"))
    again = again.join(hosts, "host").select(F.lit(OPEN).alias("kind"), F.lit("").alias("key"), "depth", "host", "rules", "part")
    sweep = Window.partitionBy("part").orderBy("key", "kind", "path", "mix").rowsBetween(Window.unboundedPreceding, 0)
    stack = {
        f"open_{d}": F.last(F.when(F.col("depth") == d, F.struct("host", "rules")), ignorenulls=True).over(sweep) for d in depths
    }
    swept = dealt.unionByName(again, allowMissingColumns=True).select("kind", "id", "host", "key", "path", *[c.alias(n) for n, c in stack.items()])
    best = F.coalesce(F.lit(None).cast("struct<name:string,action:string>"), *[_fitting(F.col(n)) for n in stack])
    return (
        swept.where(F.col("kind") == URL)
        .withColumn("best", best)
        .select(
            F.col("id").alias(id), "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.action", F.lit("allow")).alias("verdict")
        )
    )


def _fitting(level: Column) -> Column:
    """The longest rule of an open host whose path fits, or null; a closed host has no rules."""
    fits = F.filter(level["rules"], lambda r: F.startswith(F.col("path"), r["path"]))
    return F.when(F.size(fits) > 0, F.struct(F.concat(level["host"], fits[0]["path"]).alias("name"), fits[0]["action"].alias("action")))
