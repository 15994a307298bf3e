"""URL verdicts: domain rules first, boosted trees on lexical features for the rest."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.llm.common import store

TRAINING_ROWS = 10_000
TREES, DEPTH = 10, 3
PRIOR_ROWS = 5  # weight of the overall share in the share of a host suffix


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty for a null url or one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (urls.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase,
                                                ascii_lowercase))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def matching_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; a short list given as {"net/": "block"}."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = text.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith(f".{host}"))
                & F.col("path").startswith(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _suffixes() -> list[Column]:
    return [F.substring_index("host", ".", -1), F.substring_index("host", ".", -2)]


def _features(url_col: str, shares: list[Column]) -> Column:
    """Length, depth, digits, entropy, parameters, punctuation and the shares of the host's suffixes."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.split(F.lower(url), "")
    entropy = F.aggregate(
        F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters)),
        F.lit(0.0), lambda total, p: total - p * F.log2(p))
    numbers = [F.length(url), F.length("host"), F.length("path"), F.regexp_count("path", F.lit("/[^/]")),
               F.regexp_count("host", F.lit(r"\.")), F.regexp_count("host", F.lit("-")),
               F.regexp_count(url, F.lit("[0-9]")) / size, F.regexp_count(url, F.lit("[?&][^?&#]")), entropy, *shares]
    return F.array(*[n.cast("double") for n in numbers])


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: dict[str, str], url_col: str = "url",
               rows: int = TRAINING_ROWS) -> DataFrame:
    """``urls`` with host, path, rule and verdict (allow or block); own columns of these names give way.

    ``labelled`` has url and blocked (0 or 1); at most ``rows`` distinct urls of it,
    chosen by hash, are learnt from. Null urls and labels there are passed over.
    When it lacks one of the labels, the other is the verdict wherever no rule
    fits; with no labels that is allow. Null and odd urls are judged like others.
    """
    known = labelled.where("url is not null and blocked is not null").groupBy("url").agg(
        F.max("blocked").cast("double").alias("label"))
    sample = store(with_host_and_path(known.orderBy(F.xxhash64("url"), "url").limit(rows)), "url-samples")
    overall = sample.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    rule, ruled = matching_rule(rules)
    out = with_host_and_path(urls, url_col).withColumn("rule", rule)
    if overall[0] is None or overall[1] == overall[2]:
        return out.withColumn("verdict", F.coalesce(ruled, F.lit("block" if overall[0] else "allow")))
    shares = []
    for suffix in _suffixes():  # at most as many as there are sample rows
        found = sample.groupBy(suffix.alias("suffix")).agg(F.sum("label").alias("blocked"), F.count("*").alias("n"))
        known_shares = found.where("n > 1").select(
            "suffix", ((F.col("blocked") + PRIOR_ROWS * overall[0]) / (F.col("n") + PRIOR_ROWS)).alias("share"))
        pairs = [F.lit(x) for r in known_shares.collect() for x in r]
        lookup = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,double>")
        shares.append(F.coalesce(F.try_element_at(lookup, suffix), F.lit(float(overall[0]))))
    features = "_url_features"
    training = store(sample.select("label", _features("url", shares).alias("values")), "url-training")
    model = GBTClassifier(featuresCol=features, maxIter=TREES, maxDepth=DEPTH, seed=7).fit(
        training.select("label", array_to_vector("values").alias(features)))
    model.setPredictionCol("_url_blocked").setRawPredictionCol("").setProbabilityCol("")
    judged = model.transform(out.withColumn(features, array_to_vector(_features(url_col, shares))))
    return (judged.withColumn("verdict", F.coalesce(ruled, F.when(F.col("_url_blocked") > 0.5, "block").otherwise("allow")))
            .drop(features, "_url_blocked"))
