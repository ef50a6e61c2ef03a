"""Allow and block rules for hosts and paths, looked up by hashes of URL expressions.

Every URL is expanded into the expressions a rule for it could have: each suffix of its host at a dot
with each prefix of its path at a slash.  Expressions meet rules on the first bytes of their SHA-256
digest; the whole digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
ALLOW, BLOCK = "allow", "block"
LANGUAGE_RULES = [("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
                  ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK)]


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    """Of a host and the part of a path up to its last slash."""
    return F.sha2(F.concat(host, F.lit(" "), F.regexp_extract(path, r"(?s)^(.*/)?", 0)), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """Judge the URL of each row by the longest fitting rule.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains where the URL's
    path starts with the rule's; of equally long rules, the one last in code-point order decides.  Returns a
    row per row of ``pages``: ``page``, a struct of its columns; ``host``, ``path``; ``rule``, host and path of
    the deciding rule, or null; and ``verdict``, which is ``default`` where no rule fits.

    Each distinct host and path is expanded once, and no deeper than the deepest rule reaches.
    """
    rows = pages.select(F.struct(*(pages[f"`{c}`"] for c in pages.columns)).alias("page"),
                        url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))
    known = rules.select(lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
                         "verdict").where("rule_host is not null").withColumn("digest", _digest(
                             F.col("rule_host"), F.col("rule_path")))
    deepest = known.agg(F.max(F.length("rule_path")), F.max(F.size(F.split("rule_host", r"\.")))).first()
    length, labels = (x or 0 for x in deepest)

    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
                           lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    steps = F.split(F.left("path", F.lit(length)), "/")
    prefixes = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.when(n == 0, "").otherwise(
        F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))))
    expressions = rows.where("host <> ''").select("host", "path").distinct().select(
        "host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes")).select(
        "host", "path", F.explode("prefixes").alias("prefix"), "suffix").select(
        "host", "path", F.sha2(F.concat("suffix", F.lit(" "), "prefix"), 256).alias("digest"))
    hits = expressions.alias("e").join(
        known.alias("r"), (F.left("e.digest", F.lit(PREFIX_DIGITS)) == F.left("r.digest", F.lit(PREFIX_DIGITS)))
        # Digests are equally long: written so, comparing them whole confirms a hit and is no second join key.
        & F.startswith("e.digest", "r.digest") & F.startswith("e.path", "r.rule_path"))
    rule = F.concat("rule_host", "rule_path")
    judged = hits.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best"))
    return rows.join(judged, ["host", "path"], "left").select(
        "page", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all pages by rules for the language folders of their hosts."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(LANGUAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page.page_id", "host", "path", "rule", "verdict")
