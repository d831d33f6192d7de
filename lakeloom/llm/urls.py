"""URL filtering against allow and block rules for hosts and paths.

A rule such as ``example.net/en/`` fits its host, all subdomains of it, and every path
that starts with the rule's path. Each URL is expanded into the rule expressions that
could fit it: every suffix of its host at a dot, with every prefix of its path at a
slash. Expressions and rules meet in an equality join on the first bits of their SHA-256
digests; the whole digests then confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.joins import maybe_broadcast

ALLOW, BLOCK = "allow", "block"
DIGEST_PREFIX = 8  # hexadecimal digits


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in
    lower case; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ends(parts: Column, joint: str, most: int) -> Column:
    """All suffixes of a list of names of at most ``most`` names, joined again."""
    longest = F.least(F.size(parts), F.lit(most))
    return F.transform(F.sequence(F.lit(1), longest), lambda n: F.array_join(F.slice(parts, -n, n), joint))


def _starts(path: Column, most: int, lengths: list[int]) -> Column:
    """Prefixes of a path that end at its first ``most`` slashes, and those of ``lengths``."""
    names = F.split(path, "/")
    slashes = F.least(F.size(names) - 1, F.lit(most))
    at_slash = F.when(
        slashes > 0,
        F.transform(F.sequence(F.lit(1), slashes), lambda n: F.concat(F.array_join(F.slice(names, 1, n), "/"), F.lit("/"))),
    ).otherwise(F.array().cast("array<string>"))
    others = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]
    return F.array_distinct(F.array_compact(F.concat(at_slash, F.array(*others).cast("array<string>"))))


def filter_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Judge every row of ``pages`` by ``rules`` (``rule``, ``verdict``).

    A rule is written as host and path joined, the host ending at the first slash; a rule
    without a slash fits every path. Returns ``page`` (the whole input row as a struct, so
    that no column name can clash) with ``host``, ``path``, ``rule`` and ``verdict``. The
    longest fitting rule wins, ``block`` before ``allow`` if a rule is listed as both; with
    none, ``rule`` is null and the verdict is ``default``. Null URLs have an empty host,
    which no rule fits. Repeated rows come back repeated, and null rules are ignored.

    How many names of a host and of a path are expanded follows from the rules themselves,
    so no rule is missed and a URL of thousands of names costs no more than it must.
    """
    own = rules.where(F.col("rule").isNotNull() & (F.col("rule") != "")).select("rule", "verdict")
    own = own.groupBy("rule").agg(F.max("verdict").alias("verdict"))
    host = F.substring_index("rule", "/", 1)
    path = F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
    ended = path.endswith("/")
    shape = own.agg(
        F.max(F.size(F.split(host, r"\."))).alias("names"),
        F.max(F.when(ended, F.size(F.split(path, "/")) - 1)).alias("slashes"),
        F.collect_set(F.when(~ended, F.length(path))).alias("lengths"),
    ).first()

    judged = pages.select(
        F.struct(*[pages[c] for c in pages.columns]).alias("page"),
        url_host(pages[url]).alias("host"),
        url_path(pages[url]).alias("path"),
    )
    hosts = _ends(F.split("host", r"\."), ".", shape["names"] or 1)
    paths = _starts(F.col("path"), shape["slashes"] or 0, sorted(shape["lengths"]))
    expressions = (
        judged.select("host", "path")
        .where(F.col("host") != "")
        .distinct()
        .select("host", "path", F.explode(hosts).alias("suffix"))
        .select("host", "path", "suffix", F.explode(paths).alias("prefix"))
        .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, DIGEST_PREFIX))
    )
    digests = own.select("rule", "verdict", F.sha2("rule", 256).alias("whole")).withColumn(
        "short", F.substring("whole", 1, DIGEST_PREFIX)
    )
    fitting = (
        expressions.join(maybe_broadcast(digests), "short")
        .where(F.col("digest") == F.col("whole"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    )
    return judged.join(fitting, ["host", "path"], "left").select(
        "page", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
