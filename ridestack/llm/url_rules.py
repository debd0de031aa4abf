"""Allow and block rules for URLs, by host suffix and path prefix.

A rule such as ``example.com/en/`` fits its host and all subdomains wherever
the path starts with the rule's path; of several that fit, the longest wins.
Each URL is expanded into the expressions that could be rules, these are
joined with the rules on a short hash prefix, and full digests confirm a hit.
Only built-in functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.llm.frames import unused_name

#: Hex digits of the digest on which expressions and rules are joined.
HASH_DIGITS = 8


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, ``A``-``Z`` in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``pages`` needs ``url``; its other columns pass through, but for any with
    those four names, which are replaced. ``rules`` has ``rule`` (host and
    path in one text) and ``verdict``. A URL that is NULL or has no ``://``
    has an empty host and path. Of fitting rules of the same length, the one
    with the longer host wins. Without a fitting rule, ``rule`` is NULL and
    the verdict is ``default``. Rows that repeat are judged alike.
    """
    known = (
        rules.where("rule is not null")
        .groupBy("rule")
        .agg(F.min("verdict").alias("verdict"))
        .withColumn("digest", F.sha2("rule", 256))
        .withColumn("hash_prefix", F.substring("digest", 1, HASH_DIGITS))
    )
    # Only expressions with as many host labels and path characters as some rule can be one.
    labels = F.size(F.split(F.substring_index("rule", "/", 1), r"\."))
    path_length = F.length("rule") - F.length(F.substring_index("rule", "/", 1))
    shapes = known.agg(F.collect_set(F.struct(labels.alias("labels"), path_length.alias("path_length")))).scalar()

    urls = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    expressions = (
        urls.select("host", "path")
        .distinct()
        .withColumn("shape", F.explode(shapes))
        .where("size(split(host, '[.]')) >= shape.labels and length(path) >= shape.path_length")
        .withColumn("rule", F.expr("substring_index(host, '.', -shape.labels) || substring(path, 1, shape.path_length)"))
        .withColumn("digest", F.sha2("rule", 256))
        .select("host", "path", "digest", F.substring("digest", 1, HASH_DIGITS).alias("hash_prefix"))
    )
    best = unused_name(urls, "best")
    longest = F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)))
    judged = (
        expressions.join(known, ["hash_prefix", "digest"])
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), longest).alias(best))
    )
    return urls.join(judged, ["host", "path"], "left").select(
        *[c for c in urls.columns if c not in ("host", "path")],
        "host",
        "path",
        F.col(f"{best}.rule").alias("rule"),
        F.coalesce(f"{best}.verdict", F.lit(default)).alias("verdict"),
    )
