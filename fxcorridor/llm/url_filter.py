"""Judge URLs by a table of host and path rules.

Each URL is expanded into the expressions a rule could have: suffixes of its
host joined with prefixes of its path. Expressions meet rules in an equi-join on
a short hash; the full digest then confirms the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxcorridor.llm.storage import small_side, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_VERDICT = "allow"

# (host, path, verdict): a path of "/" covers the whole host.
EXAMPLE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; empty if the URL is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """The verdict on every URL by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path. The longest fitting rule wins, the longer host on a tie, then
    ``block`` before ``allow``. A URL that no rule fits gets ``default``.

    Returns one row per input row: the id, host, path, rule (host and path, or
    null) and verdict. Repeated rows are each returned; a null URL has an empty
    host and path.
    """
    rules = stored(rules.select("host", "path", "verdict").distinct(), "url_rules")
    # A URL is expanded only to the host depths and path lengths that rules have.
    depths = [r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect()]
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    keyed = rules.select(_digest(F.concat("host", "path")).alias("rule_digest"), F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("verdict")).alias("found")).withColumn("short", _short(F.col("rule_digest")))

    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    labels = F.size(F.split("host", r"\."))
    suffixes = F.transform(F.filter(F.array(*map(F.lit, depths)).cast("array<int>"), lambda n: n <= labels),
                           lambda n: F.array_join(F.slice(F.split("host", r"\."), -n, n), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    # The leading null stands for the row itself, so rows without expressions stay and repeated rows can be counted.
    expanded = (urls.withColumn("expression", F.explode(F.concat(F.array(F.lit(None).cast("string")), expressions)))
                .withColumn("digest", _digest(F.col("expression"))).withColumn("short", _short(F.col("digest"))))
    matched = expanded.join(small_side(keyed), "short", "left")
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("found")))
    judged = (matched.groupBy("id", "host", "path")
              .agg(best.alias("best"), F.count_if(F.col("expression").isNull()).alias("copies")))
    return (judged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
