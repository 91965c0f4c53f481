"""Allow or block web pages by their address.

A short list of rules decides the addresses it covers. Those addresses are also
the labelled examples from which gradient-boosted trees learn to judge all
others by lexical features: length, depth, share of digits, entropy,
parameters, and how common and how often blocked the other hosts of a site are. A
top-level domain is no feature: rules often cover one as a whole, and it would decide alone. Everything
runs as DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

#: Most labelled addresses that the trees are fitted on.
SAMPLE = 50_000

#: Undecided hosts that each site starts with, so that sites with few labelled hosts stay near the middle.
SMOOTHING = 2

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

FEATURES = ["length", "path_length", "depth", "labels", "digits", "entropy", "parameters",
            "site_hosts", "site_blocked"]


def with_parts(pages: DataFrame) -> DataFrame:
    """Add host (between ``://`` and the path, A-Z lower-cased) and path; both empty without ``://``."""
    after = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    after = F.coalesce(after, F.lit(""))
    return pages.withColumn("host", F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER)) \
        .withColumn("path", F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) whose host is that of the page or above it and whose path begins the page's."""
    cases = []
    for rule in sorted(rules, key=len, reverse=True):
        host, path = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        cases.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _with_lexical_features(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    entropy = F.aggregate(  # over the distinct characters
        F.array_distinct(F.split(url, "")), F.lit(0.0),
        lambda total, c: total + F.when(c == "", 0.0).otherwise(
            -(length - F.length(F.replace(url, c, F.lit("")))) / length
            * F.log2((length - F.length(F.replace(url, c, F.lit("")))) / length)))
    return pages.withColumns({
        "length": F.length(url), "path_length": F.length("path"),
        "depth": F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
        "labels": F.size(F.split("host", r"\.")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / length, "entropy": entropy,
        "parameters": F.size(F.split(url, "[?&]")) - 1,
        "site": F.substring_index("host", ".", -2)})


def _site_statistics(pages: DataFrame) -> DataFrame:
    """Per host: the logarithm of the number of hosts of its site (the last two parts), and the blocked share of the others.

    Each host counts once, however many pages it has, and never for itself: an example's own label is not in its features.
    """
    hosts = pages.groupBy("site", "host").agg(F.avg("blocked").alias("share"))
    sites = hosts.groupBy("site").agg(F.count("*").alias("hosts"), F.count("share").alias("labelled"), F.sum("share").alias("shares"))
    others = F.col("labelled") - F.col("share").isNotNull().cast("int")
    blocked = F.coalesce("shares", F.lit(0.0)) - F.coalesce("share", F.lit(0.0))
    return hosts.join(sites, "site").select("host", F.log1p("hosts").alias("site_hosts"), (
        (blocked + SMOOTHING / 2) / (others + SMOOTHING)).alias("site_blocked"))


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to ``pages`` (``url``).

    Columns of these names are replaced. ``rules`` is a short list of the form
    ``{"example.org/fr/": "allow"}``; the longest match wins. A page without a rule is
    judged by the trees, also one without an address, which counts as an empty one. When the rules cover no page, or only one verdict
    occurs, there is nothing to learn: then other pages get that verdict, else ``allow``.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    row = F.struct(*kept).alias("row")  # keeps other columns out of the way
    known = with_parts(pages.select(row, F.col("url").alias("url"))).withColumn("rule", matching_rule(rules))
    verdict = reduce(lambda found, r: found.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), None))
    known = known.withColumn("ruled", verdict)
    known = _with_lexical_features(known.withColumn("blocked", (F.col("ruled") == "block").cast("double")))
    verdicts = [r.ruled for r in known.where("ruled is not null").select("ruled").distinct().collect()]
    if len(verdicts) == 2:
        known = known.join(_site_statistics(known), "host")
        known = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
        examples = reliable_checkpoint(known.where("blocked is not null").select("url", "features", "blocked").orderBy(
            F.xxhash64("url"), "url").limit(SAMPLE))  # the learner reads them many times
        trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=7, maxBins=32).fit(examples)
        known = trees.transform(known)
        other = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        other = F.lit(verdicts[0] if verdicts else "allow")
    return known.select("row.*", "host", "path", "rule", F.coalesce("ruled", other).alias("verdict"))
