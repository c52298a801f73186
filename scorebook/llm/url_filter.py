"""Allow or block web addresses: written rules first, boosted trees for the rest.

The trees are trained on the addresses that the rules decide, from lexical
features only: lengths, depth, share of digits, entropy, numbers of parameters,
and how often addresses with the same host ending were blocked.

Defined results: a null address, or one without ``://``, has an empty host and
path and fits no rule; without decided addresses of both verdicts the trees give
way to the commoner verdict, ``allow`` if there is none.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.sources.tables import read_table

#: Host and path beginnings with their verdicts; the longest that fits decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Decided addresses that the trees are fitted on at most, chosen by a hash.
MAX_TRAINING_ROWS = 100_000
FEATURES = (
    "url_length host_length path_length depth host_parts digit_share host_digit_share hyphens entropy parameters"
    " escapes suffix_rows suffix_blocked"
).split()


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the address's or a parent of it, and whose path begins the address's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that one address has by itself; reads ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    count = lambda c, pattern: F.regexp_count(c, F.lit(pattern)).cast("double")
    length = F.greatest(F.char_length(url), F.lit(1)).cast("double")
    characters = F.split(url, "")
    portion = lambda c: F.size(F.filter(characters, lambda x: x == c)) / length
    entropy = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda s, c: s - F.when(portion(c) > 0, portion(c) * F.log2(portion(c))).otherwise(0.0))
    return urls.withColumns({
        "url_length": length,
        "host_length": F.char_length("host").cast("double"),
        "path_length": F.char_length("path").cast("double"),
        "depth": count(F.col("path"), "/[^/]"),
        "host_parts": count(F.col("host"), "[^.]+"),
        "digit_share": count(url, "[0-9]") / length,
        "host_digit_share": count(F.col("host"), "[0-9]") / F.greatest(F.char_length("host"), F.lit(1)),
        "hyphens": count(F.col("host"), "-"),
        "entropy": entropy,
        "parameters": count(url, "[?&][^?&#=]+="),
        "escapes": count(url, "%[0-9A-Fa-f]{2}"),
        "suffix": F.regexp_extract("host", r"([^.]*\.?[^.]*)$", 1),
    })


def with_verdicts(urls: DataFrame, rules: dict[str, str], max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Rows of (``key``, ``url``) with ``host``, ``path``, ``rule`` and ``verdict``."""
    named = urls.select("key", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    named = named.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.create_map(*(F.lit(x) for item in rules.items() for x in item))[F.col("rule")] if rules else F.lit(None).cast("string")
    features = lexical_features(named.withColumn("decided", verdict))
    blocked = (F.col("decided") == "block").cast("double")
    suffixes = features.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_rows"),
        ((F.coalesce(F.sum(blocked), F.lit(0.0)) + 1) / (F.count("decided") + 2)).alias("suffix_blocked"),
    )
    features = features.join(suffixes, "suffix", "left")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)

    counts = {r.decided: r["count"] for r in named.groupBy(verdict.alias("decided")).count().collect()}
    out = ["key", "url", "host", "path", "rule"]
    if not (counts.get("allow") and counts.get("block")):
        common = "block" if counts.get("block") else "allow"
        return named.select(*out, F.coalesce(verdict, F.lit(common)).alias("verdict"))
    known = vectors.where("decided is not null").withColumn("label", blocked).select("label", "features", "url")
    if counts["allow"] + counts["block"] > max_training_rows:
        known = known.orderBy(F.xxhash64("url"), "url").limit(max_training_rows)
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=7, cacheNodeIds=False).fit(known.select("label", "features"))
    scored = model.transform(vectors)
    guess = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return scored.select(*out, F.coalesce("decided", guess).alias("verdict"), vector_to_array("probability")[1].alias("block_score"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block the address of every page."""
    urls = read_table(spark, root, "pages").select(F.col("page_id").alias("key"), "url")
    return with_verdicts(urls, RULES).withColumnRenamed("key", "page_id").drop("url")
