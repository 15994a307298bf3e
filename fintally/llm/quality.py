"""Text quality by a sparse ensemble of rules over text statistics.

Small trees are grown on labelled texts; each of their paths is a conjunction of
comparisons. A logistic regression with an L1 penalty keeps the useful rules, and
the rules with their weights become one Spark column expression.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.common import read_table, store

TRAINING_ROWS = 10_000
TREES, DEPTH = 20, 3
PENALTY = 0.002
ACCEPT = 0.7

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, whether at most, threshold)


def with_statistics(docs: DataFrame, text_col: str = "text", name: str = "statistics") -> DataFrame:
    """Add an array of statistics of the whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))

    def per(pattern: str, whole: Column) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / whole

    def statistics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        n_words = F.greatest(F.size(words), F.lit(1))
        return F.array(
            F.log1p(n_words.cast("double")), chars / n_words,
            F.size(F.array_distinct(words)) / n_words,
            F.size(F.array_distinct(lines)) / F.size(lines), n_words / F.size(lines),
            per(r"\p{Lu}", chars), per(r"\p{N}", chars), per(r"[.,;:?'\"()-]", n_words),
            per(r"[^\p{L}\p{N}\s.,;:?'\"()-]", chars), per(r"(?<!\S)\p{L}{1,3}(?!\S)", n_words),
            per(r"[.?!](?=\s|$)", n_words))

    # As the variable of a lambda, a text is split once, also where a filter on the result is pushed down.
    parts = F.struct(F.split(text, r"\s+").alias("words"), F.split(text, "\n").alias("lines"))
    return docs.withColumn(name, F.transform(F.array(parts), statistics)[0])


def _paths(node, path: Rule = ()) -> list[Rule]:
    """Every path from the root to an inner node's child."""
    if node.getClass().getSimpleName() == "LeafNode":
        return []
    index, limit = node.split().featureIndex(), node.split().threshold()
    left, right = (*path, (index, True, limit)), (*path, (index, False, limit))
    return [left, right, *_paths(node.leftChild(), left), *_paths(node.rightChild(), right)]


def _holds(rule: Rule, statistics: Column) -> Column:
    tests = [statistics[i] <= limit if at_most else statistics[i] > limit for i, at_most, limit in rule]
    return reduce(Column.__and__, tests).cast("double")


def fit_rules(samples: DataFrame) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules from rows of statistics and label (0 or 1).

    Without both labels there are no rules and the intercept is the smoothed share
    of label 1.
    """
    counts = {r["label"]: r["count"] for r in samples.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return math.log((good + 1) / (bad + 1)), []
    rows = samples.withColumn("features", array_to_vector("statistics"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))})
    if not rules:
        return math.log((good + 1) / (bad + 1)), []
    held = F.array(*[_holds(rule, F.col("statistics")) for rule in rules])
    held_rules = store(samples.select("label", held.alias("held")).coalesce(2), "quality-rules")
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=40).fit(
        held_rules.select("label", array_to_vector("held").alias("features")))
    return model.intercept, [(r, float(w)) for r, w in zip(rules, model.coefficients, strict=True) if w]


def score_column(intercept: float, rules: list[tuple[Rule, float]], statistics: Column) -> Column:
    """The ensemble as a column expression between 0 and 1."""
    def score(values: Column) -> Column:
        total = reduce(Column.__add__, [_holds(rule, values) * weight for rule, weight in rules], F.lit(intercept))
        return 1 / (1 + F.exp(-total))

    # As the variable of a lambda, the statistics are computed once and not again for each rule.
    return F.transform(F.array(statistics), score)[0]


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are never learnt from: a quarter, by CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality"):
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    Null labels and ids are passed over; an id that is labelled both ways counts
    as label 0.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    chosen = (known.groupBy(id_col).agg(F.min(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(rows))
    samples = with_statistics(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col)
    return fit_rules(store(samples.select("label", "statistics"), "quality-samples"))


def score_quality(docs: DataFrame, model, text_col: str = "text", accept: float = ACCEPT) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``accept`` on); own columns of these names give way."""
    name = "_statistics"
    return (with_statistics(docs, text_col, name).withColumn("score", score_column(*model, F.col(name)))
            .drop(name).withColumn("predicted", (F.col("score") >= accept).cast("int")))


def run_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
