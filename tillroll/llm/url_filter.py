"""Allowing and blocking pages by their URL.

Listed rules decide first; the longest one that fits a URL wins.  URLs that no rule
fits are judged by gradient-boosted trees on lexical features, trained on the URLs
that the rules do decide.

A null URL, or one without "://", has an empty host and path and fits no rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import stored

# Host and beginning of the path -> verdict.  A rule also holds for subdomains.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

MAX_TRAINING_URLS = 20_000  # labelled URLs that the trees are trained on
SUFFIX_BUCKETS = 1024  # suffixes share this many buckets, so their table has a size bound
SUFFIXES = ("top", "domain", "section", "file")
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789"


def host_of(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end; A to Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    """Length, depth, digits, entropy and parameters of a URL, as doubles."""
    url = F.lower(F.coalesce(url, F.lit("")))
    length = F.length(url)
    count = lambda text, sign: F.length(text) - F.length(F.replace(text, F.lit(sign)))
    known = [count(url, s) for s in SYMBOLS]
    rest = length - F.length(F.regexp_replace(url, "[^a-z0-9]", ""))
    share = lambda n: n / F.greatest(length, F.lit(1))
    entropy = -F.aggregate(F.array(*known, rest), F.lit(0.0), lambda sum, n: sum + F.when(n > 0, share(n) * F.log2(share(n))).otherwise(0.0))
    digits = length - F.length(F.translate(url, "0123456789", ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    features = [
        length, F.length(host), F.length(path), count(path, "/"), share(digits), entropy,
        count(query, "="), count(host, "."), count(host, "-"), F.contains(url, F.lit("#")),
    ]
    return [f.cast("double") for f in features]


def suffix_buckets(host: Column, path: Column) -> list[Column]:
    """Buckets of the top-level domain, the two last names, the first path section and the file ending."""
    parts = (
        F.substring_index(host, ".", -1),
        F.substring_index(host, ".", -2),
        F.regexp_extract(path, r"^/([^/]*)/", 1),
        F.regexp_extract(path, r"(\.[^./]*|/)$", 1),
    )
    return [F.pmod(F.xxhash64(F.lit(kind), part), F.lit(SUFFIX_BUCKETS)) for kind, part in zip(SUFFIXES, parts)]


@dataclass(frozen=True)
class UrlModel:
    """Trees with the suffix statistics that they need; without trees, one verdict for all."""

    suffixes: DataFrame  # kind, bucket, blocked; at most SUFFIX_BUCKETS rows of each kind
    trees: GBTClassificationModel | None
    always: str = "allow"

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``guess`` ("allow" or "block") to rows with url, host and path."""
        if self.trees is None:
            return urls.withColumn("guess", F.lit(self.always))
        judged = self.trees.transform(with_features(urls, self.suffixes))
        return judged.select(*urls.columns, F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("guess"))


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``features``: the lexical ones and the share of blocked URLs with each suffix."""
    # One map for each kind of suffix, in a single row.
    maps = suffixes.groupBy().pivot("kind", list(SUFFIXES)).agg(F.map_from_entries(F.collect_list(F.struct("bucket", "blocked"))))
    host, path = F.col("host"), F.col("path")
    joined = urls.crossJoin(F.broadcast(maps))
    shares = [F.coalesce(F.try_element_at(F.col(kind), bucket), F.lit(0.5)) for kind, bucket in zip(SUFFIXES, suffix_buckets(host, path))]
    return joined.withColumn("features", array_to_vector(F.array(*lexical_features(F.col("url"), host, path), *shares))).drop(*SUFFIXES)


def train(labelled: DataFrame, max_urls: int = MAX_TRAINING_URLS) -> UrlModel:
    """Train on rows with url, host, path and verdict ("allow" or "block").

    The trees learn from at most ``max_urls`` rows, those with the lowest hash of the URL;
    the shares of blocked URLs per suffix are counted over all rows.
    """
    labelled = labelled.select("url", "host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
    some = stored(labelled.orderBy(F.xxhash64("url"), "url").limit(max_urls))
    by_label = {r.label: r.n for r in some.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), bucket.alias("bucket")) for kind, bucket in zip(SUFFIXES, suffix_buckets(F.col("host"), F.col("path")))])
    each = labelled.select("label", F.explode(kinds).alias("s"))
    blocked = (F.sum("label") + 1) / (F.count("label") + 2)
    suffixes = stored(each.groupBy("s.kind", "s.bucket").agg(blocked.alias("blocked")))
    if len(by_label) < 2:
        return UrlModel(suffixes, None, "block" if 1.0 in by_label else "allow")
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=1)
    return UrlModel(suffixes, trees.fit(with_features(some, suffixes).select("features", "label")))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """page_id, host, path, the rule that fits (or null) and the verdict of every page."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    model = train(ruled.where(F.col("rule").isNotNull()).withColumn("verdict", by_rule))
    return model.judge(ruled).select("page_id", "host", "path", "rule", F.coalesce(by_rule, "guess").alias("verdict"))
