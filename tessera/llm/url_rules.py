"""Allow and block rules for URLs, matched by a sorted sweep.

A host's labels in reverse order, each followed by a dot, turn "this host
and all its subdomains" into one interval of keys: ``example.com`` becomes
``com.example.``, and every subdomain sorts right behind it.  Intervals of
different rules nest or are apart.  Rules and URLs are sorted together by
key; the last rule host at or before a URL carries the stack of hosts that
enclose it, and the rules of that stack whose host and path fit the URL
are all the rules that do.

Every shard of the sweep holds all rules and a share of the URLs, so no
host, however common, makes a large shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
RESULTS = ("host", "path", "rule", "verdict")


def url_host(url: Column) -> Column:
    """Host with port and user as written, A-Z lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as rows of ``host``, ``path`` and ``verdict`` from pairs such as ``("block", "example.com/en/")``."""
    rows = [F.struct(F.lit(text.partition("/")[0]).alias("host"), F.lit("/" + text.partition("/")[2]).alias("path"),
                     F.lit(verdict).alias("verdict")) for verdict, text in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """For each rule host its key and the rules of that host and of all hosts enclosing it."""
    own = (rules.where("host is not null and path is not null")
           .select(host_key(F.translate("host", UPPER, LOWER)).alias("key"), "path", "verdict",
                   F.concat("host", "path").alias("rule"))
           .groupBy("key").agg(F.collect_set(F.struct("key", "path", "verdict", "rule")).alias("rules")))
    # Every leading part of a key that ends in a dot is the key of an enclosing host.
    labels = F.split(F.rtrim(F.col("key"), F.lit(".")), r"\.")
    prefixes = own.select(F.col("key").alias("inner"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("key"))
    return (prefixes.join(own, "key").groupBy("inner").agg(F.flatten(F.collect_list("rules")).alias("stack"))
            .withColumnRenamed("inner", "key"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The rule with the longest text wins, then the one with the longer
    host; a URL without a rule gets a null rule and the default verdict.
    Columns of the input with these names are replaced.  Repeated rows
    stay repeated.  Reads no column but ``url`` beyond those returned.
    """
    spark = pages.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in pages.columns if c not in RESULTS]
    host = url_host(F.col(url))
    urls = pages.select(F.pmod(F.xxhash64(*[c for c, kind in pages.dtypes if not kind.startswith("map")]),
                               F.lit(shards)).alias("shard"),
                        host_key(host).alias("key"), F.lit(None).alias("stack"),
                        F.struct(*kept, host.alias("host"), url_path(F.col(url)).alias("path")).alias("page"))
    marks = rule_stacks(rules).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                                      "key", "stack", F.lit(None).alias("page"))
    sweep = Window.partitionBy("shard").orderBy("key", F.col("page").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = (marks.unionByName(urls).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
             .where(F.col("page").isNotNull()))
    fitting = F.filter("stack", lambda r: F.col("key").startswith(r["key"])
                       & F.col("page.path").startswith(r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        F.length(r["rule"]), F.length(r["key"]), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return (swept.withColumn("best", best)
            .select("page.*", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
