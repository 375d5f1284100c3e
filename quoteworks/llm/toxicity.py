"""Classifier chain for toxicity categories.

Categories are predicted one after another by linear models over words, and
each later model also sees the probabilities of the earlier categories.  For
training these come from models that had not seen the document, so a later
model learns how far they can be trusted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored, text_key

MAX_LABELLED = 10_000  # rows that a chain is fitted to at most, the first by hash
MAX_WORDS = 4_096  # words that the models look at
PENALTY = 0.0001
MIN_DOCS = 4  # a word in fewer labelled documents is left out
BEGINNINGS = (4, 5)  # letters
FOLDS = 3


def _starts(words: Column, letters: int) -> Column:
    long = F.filter(words, lambda w: F.length(w) >= letters)
    return F.transform(long, lambda w: F.concat(F.substring(w, 1, letters), F.lit("-")))


def _words(text: Column) -> Column:
    """Lower-case words of a text and their beginnings, which catch a word in
    its inflected and compound forms."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    starts = [_starts(words, n) for n in BEGINNINGS]
    return F.concat(words, *starts)


def telling_words(labelled: DataFrame, categories: Sequence[str]) -> list[str]:
    """The ``MAX_WORDS`` words whose presence depends most on any category, by
    the chi-squared statistic."""
    totals = labelled.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    n = totals["n"]
    seen = labelled.select(F.explode(F.array_distinct("words")).alias("word"), *categories).where("word <> ''")
    counts = seen.groupBy("word").agg(F.count("*").alias("docs"), *[F.sum(c).alias(c) for c in categories]).where(F.col("docs") >= MIN_DOCS)

    def statistic(c: str) -> Column:
        yes = totals[c] or 0
        gap = F.col(c) * n - F.col("docs") * yes
        return gap * gap / (F.col("docs") * (n - F.col("docs")) * float(max(1, yes * (n - yes))) + 1.0)

    best = F.greatest(*[statistic(c) for c in categories], F.lit(0.0))
    return [r.word for r in counts.orderBy(F.desc(best), "word").limit(MAX_WORDS).collect()]


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted models in the order of their categories."""

    categories: Sequence[str]
    words: CountVectorizerModel | None
    models: Sequence[LogisticRegressionModel | float]

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the probability of each category to every row, as ``p_<category>``.

        A null text counts as empty.  Columns named like an added one are
        replaced.
        """
        added = [f"p_{c}" for c in self.categories]
        rows = docs.select(F.struct("*").alias("doc"), _words(F.col(text)).alias("words"))
        rows = self.words.transform(rows) if self.words else rows
        for c, model in zip(self.categories, self.models, strict=True):
            rows = _predicted(rows, model, c, self.categories)
        return rows.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c not in added], *added)


def _features(rows: DataFrame, category: str, categories: Sequence[str]) -> DataFrame:
    earlier = [f"p_{c}" for c in categories[: categories.index(category)]]
    return VectorAssembler(inputCols=["present", *earlier], outputCol="features").transform(rows)


def _predicted(rows: DataFrame, model: LogisticRegressionModel | float, category: str, categories: Sequence[str]) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn(f"p_{category}", F.lit(model))
    scored = model.transform(_features(rows, category, categories))
    return scored.withColumn(f"p_{category}", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def _fitted(rows: DataFrame, category: str, categories: Sequence[str]) -> LogisticRegressionModel | float:
    """A model, or the constant probability if all rows have the same label."""
    n, yes = rows.agg(F.count("*"), F.coalesce(F.sum(category), F.lit(0))).first()
    if yes in (0, n):
        return float(bool(yes))
    learner = LogisticRegression(labelCol=category, regParam=PENALTY, maxIter=30, standardization=False)
    return learner.fit(_features(rows, category, categories))


def fit_chain(labelled: DataFrame, categories: Sequence[str], text: str = "text") -> ToxicityChain:
    """Fit a chain to rows with a text and a 0 or 1 in each category column.

    Rows with a null text or label are left out, others as under
    ``MAX_LABELLED``.  Without any row every probability is 0.
    """
    categories = list(categories)
    key = text_key(F.col(text))[0]
    rows = labelled.select(key.alias("key"), F.col(text).alias("text"), *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    # the limit leaves one partition; dealt out again, all cores take part in training
    rows = rows.orderBy("key", *categories).limit(MAX_LABELLED).repartition(2 * labelled.sparkSession.sparkContext.defaultParallelism, "key")
    rows = stored(rows.select(_words(F.col("text")).alias("words"), F.pmod("key", F.lit(FOLDS)).alias("fold"), *categories), "labelled")
    words = telling_words(rows, categories)
    if not words:
        rate = rows.agg(*[F.avg(c).alias(c) for c in categories]).first()
        return ToxicityChain(categories, None, [float(rate[c] or 0.0) for c in categories])
    counter = CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="present").setBinary(True)
    rows = stored(counter.transform(rows).drop("words"), "labelled-words")
    models = []
    for category in categories:
        models.append(_fitted(rows, category, categories))
        if category != categories[-1]:
            held_out = [
                _predicted(rows.where(F.col("fold") == i), _fitted(rows.where(F.col("fold") != i), category, categories), category, categories)
                for i in range(FOLDS)
            ]
            rows = stored(reduce(DataFrame.union, held_out), "held-out")
    return ToxicityChain(categories, counter, models)
