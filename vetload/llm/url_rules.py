"""URL filtering: a written rule list first, then association rules mined from labels.

The mined rules say "URLs with these tokens are mostly unwanted". FP-growth finds the
token sets, support and confidence prune them, and an inverted index that lists each rule
under its rarest token finds the URLs a rule applies to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
UNWANTED = "label=unwanted"


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("org", "/", "allow"),
    SiteRule("example.org", "/es/", "block"),
    SiteRule("example.org", "/en/1", "block"),
    SiteRule("com", "/fr/", "allow"),
    SiteRule("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the host's end to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: Sequence[SiteRule] = SITE_RULES) -> Column:
    """Name and verdict of the longest rule that fits, as a struct; NULL if none does."""
    fitting = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                      F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(url: Column) -> Column:
    """Distinct labels of the host, segments of the path and names of query parameters."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    parts = F.concat(
        F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host="), x)),
        F.transform(F.split(url_path(url), "/"), lambda x: F.concat(F.lit("path="), x)),
        F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("query="), F.substring_index(x, "=", 1))))
    return F.array_distinct(F.filter(F.coalesce(parts, F.array()), lambda x: ~x.endswith("=")))


def mine_url_rules(labelled: DataFrame, url_col: str = "url", unwanted_col: str = "unwanted",
                   min_rows: int = 25, min_share: float = 0.001, min_confidence: float = 0.6) -> DataFrame:
    """Token sets whose URLs are mostly unwanted: ``tokens``, ``confidence``, ``index_token``.

    A set must occur in ``min_rows`` unwanted URLs, and in ``min_share`` of all labelled
    ones. No labelled rows give no rules. NULL labels and URLs are left out.
    """
    rows = labelled.filter(F.col(url_col).isNotNull() & F.col(unwanted_col).isNotNull()).select(
        F.when(F.col(unwanted_col), F.concat(url_tokens(F.col(url_col)), F.array(F.lit(UNWANTED))))
        .otherwise(url_tokens(F.col(url_col))).alias("items"))
    n = rows.count()
    if n < min_rows:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, confidence double, index_token string")
    model = FPGrowth(itemsCol="items", minSupport=max(min_share, min_rows / n), minConfidence=min_confidence).fit(rows)
    rules = model.associationRules.filter(F.col("consequent")[0] == UNWANTED).select(F.col("antecedent").alias("tokens"), "confidence")
    frequency = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(frequency, "token")
              .groupBy("tokens", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("index_token")))
    return rarest


def judge_urls(pages: DataFrame, mined: DataFrame, id_col: str = "page_id", url_col: str = "url",
               site_rules: Sequence[SiteRule] = SITE_RULES) -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule``, ``verdict``, ``confidence``.

    A site rule decides where one fits. Otherwise a URL is blocked if a mined rule applies,
    with that rule's confidence, and allowed if none does; NULL and malformed URLs are
    allowed. Other input columns are left out.
    """
    urls = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    tokens = urls.select("url").filter("url is not null").distinct().withColumn("own", url_tokens(F.col("url")))
    found = (tokens.withColumn("index_token", F.explode("own")).join(mined, "index_token")
             .filter(F.size(F.array_except("tokens", "own")) == 0)
             .groupBy("url").agg(F.max("confidence").alias("confidence")))
    fitting = site_rule(F.col("host"), F.col("path"), site_rules)
    return (urls.join(found, "url", "left")
            .select(id_col, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "confidence")
            .withColumn("site", fitting)
            .select(id_col, "host", "path", "site.rule",
                    F.coalesce("site.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                    F.when(F.col("site").isNull(), F.col("confidence")).alias("confidence")))
