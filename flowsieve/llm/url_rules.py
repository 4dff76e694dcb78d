"""Allow and block rules for URLs, by host and path.

A rule names a host and the start of a path; it fits that host and its
subdomains. Each distinct URL is expanded into its host suffixes and the
prefixes of its path that end with a slash, and these expressions meet the rules
in an equi-join on a short hash prefix. The full digest, and what the rule's
path has after its last slash, are then confirmed. Of several fitting rules the
one with the longest text (host and path) wins, then the longer host, then block.
Everything is built-in DataFrame functions.

A null URL, or one without ``://``, has an empty host and path and fits no rule.
URLs that no rule fits are allowed unless the caller says otherwise. Repeated
rows each get their verdict; a repeated rule counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the SHA-256 digest that expressions are joined on.
PREFIX_DIGITS = 8


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end, in lower case."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (its host and path, or null) and ``verdict`` to pages with a ``url``.

    ``rules`` has columns host, path and verdict (allow or block).
    """
    rules = rules.select(_ascii_lower("host").alias("rule_host"), F.col("path").alias("rule_path"),
                         F.col("verdict").alias("rule_verdict")).distinct()
    folder = F.regexp_extract("rule_path", "(?s)^(.*/)?", 0)
    rules = rules.withColumn("digest", _digest(F.concat("rule_host", folder)))
    rules = rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))

    # Longer suffixes and deeper folders than any rule has cannot fit; this keeps long paths cheap.
    most = rules.agg(F.coalesce(F.max(F.size(F.split("rule_host", "[.]"))), F.lit(1)),
                     F.coalesce(F.max(F.size(F.split("rule_path", "/"))), F.lit(1))).first()

    urls = pages.select("url").where("url is not null").distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels, folders = F.split("host", "[.]"), F.split("path", "/")
    urls = urls.where("host != ''").select(
        "url", "path",
        F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most[0]))),
                    lambda n: F.array_join(F.slice(labels, -n, n), ".")).alias("suffixes"),
        F.transform(F.sequence(F.lit(1), F.least(F.size(folders), F.lit(most[1]))),
                    lambda n: F.concat(F.array_join(F.slice(folders, F.lit(1), n - 1), "/"),
                                       F.when(n > 1, "/").otherwise(""))).alias("folders"))
    expressions = (urls.select("url", "path", F.explode("suffixes").alias("suffix"), "folders")
                   .select("url", "path", F.explode("folders").alias("folder"), "suffix")
                   .withColumn("digest", _digest(F.concat("suffix", "folder"))))
    fitting = (expressions.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)).alias("e")
               .join(rules.alias("r"), "prefix")
               .where("e.digest = r.digest AND e.suffix = r.rule_host AND startswith(e.path, r.rule_path)"))
    order = F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("rule_verdict") == "block")
    best = fitting.groupBy("url").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")), order).alias("best"))
    return (pages.drop("host", "path", "rule", "verdict").join(best, "url", "left")
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                    url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
