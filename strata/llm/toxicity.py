"""Toxicity scores from boosted trees over dense text features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import map_text, stage, without

# Labelled rows that the model is fitted on; more are sampled down to this.
TRAINING_ROWS = 20_000
LEXICON_TERMS = 150
STEM_LETTERS = (5, 6, 7)
TREES = 20
SECOND_PERSON = ("you", "your", "yours", "du", "dich", "dein", "ihr", "tu", "toi", "vous", "votre", "te", "tus", "usted")
NEAR_WORDS = 5
# Words whose weight a task remembers.
CACHED_WORDS = 300_000
FEATURES = ("density", "kinds", "strength", "hits", "near_you", "capitals", "marks", "spelled", "repeats", "log_words")

_WORDS = re.compile(r"[^\W\d_]+")
# Disguised words: letters set apart, and signs or digits between letters.
_SPACED = re.compile(r"(?<!\w)(?:\w[ .*_-]){3,}\w(?!\w)")
_MASKED = re.compile(r"[@$*0134](?<=[^\W\d_].)[@$*0134]*[^\W\d_]")
_MARKS = re.compile(r"[!?*#$%&]")


def terms_of(words: list[str]) -> set[str]:
    """The words and their stems: the leading letters of longer words."""
    return set(words) | {w[:n] + "-" for w in words for n in STEM_LETTERS if len(w) > n}


def learn_lexicon(labelled: DataFrame, text_col: str, label_col: str) -> dict[str, float]:
    """Terms that toxic documents hold far more often than others, with the
    log of how much more often.

    Counts documents for each term in Spark and brings only the strongest
    terms to the driver.
    """

    def make():
        def compute(texts: list[bytes]) -> list:
            return [[list(terms_of(_WORDS.findall(t.decode().lower()))) for t in texts]]

        return compute

    sizes = labelled.agg(F.count("*").alias("n"), F.sum(label_col).alias("bad")).first()
    bad, good = float(sizes["bad"] or 0), float(sizes["n"] - (sizes["bad"] or 0))
    if not bad or not good:
        return {}
    terms = map_text(labelled, text_col, make, "_terms array<string>", [label_col])
    counts = terms.select(label_col, F.explode("_terms").alias("term")).groupBy("term").agg(
        F.sum(label_col).alias("in_bad"), F.sum(1 - F.col(label_col)).alias("in_good")
    )
    ratio = (F.col("in_bad") / bad) / ((F.col("in_good") + 1) / good)
    strong = counts.filter((F.col("in_bad") >= max(3.0, bad / 200)) & (ratio > 4)).withColumn("weight", F.log(ratio))
    best = strong.orderBy(F.desc(F.col("in_bad") * F.col("weight")), "term").limit(LEXICON_TERMS)
    return {r["term"]: r["weight"] for r in best.collect()}


def word_weights(lexicon: dict[str, float]) -> Callable[[str], float]:
    """The weight of a word: that of its strongest term, 0 if it has none."""

    def weight(word: str) -> float:
        return max([lexicon.get(term, 0.0) for term in terms_of([word])])

    return lru_cache(CACHED_WORDS)(weight)


def features_of(text: str, weight: Callable[[str], float]) -> list[float]:
    """The dense features of one text, in the order of ``FEATURES``."""
    words = _WORDS.findall(text)
    lower = [w.lower() for w in words]
    counts = Counter(lower)
    weights = {w: found for w in counts if (found := weight(w))}
    hits = [i for i, w in enumerate(lower) if w in weights] if weights else []
    total = max(1, len(words))
    near = sum(any(w in SECOND_PERSON for w in lower[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    capitals = sum(w.isupper() and len(w) > 1 for w in words)
    marks = len(_MARKS.findall(text))
    repeats = max(counts.values(), default=0)
    return [
        len(hits) / total,
        float(len({lower[i] for i in hits})),
        sum(weights[lower[i]] for i in hits) / total,
        float(len(hits)),
        near / total,
        capitals / total,
        marks / max(1, len(text)),
        (len(_SPACED.findall(text)) + len(_MASKED.findall(text))) / total,
        repeats / total,
        float(total.bit_length()),
    ]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``score``, the calibrated chance that a text is toxic, and
    ``predicted`` (1 from a score of 0.5).

    ``labels`` has ``id_col`` and a 0 or 1 in ``label_col``; other rows are left
    out, and of more than about 20,000 a random sample is used. A lexicon is
    learned from them. Boosted trees are fitted on four fifths of the rows,
    over lexicon densities, hits near the second person, and rates of
    capitals, punctuation and disguised spelling; isotonic regression on the
    rest turns their output into a probability. ``keep`` names the columns to carry through, all by default.

    A null text counts as empty and gets the score of a text without words.
    If only one label, or none, was given, that label's share is every score.
    """
    labels = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("double"))
    drawn = labels.sample(min(1.0, TRAINING_ROWS / max(1, labels.count())), seed=7)
    # The sample is small whatever the tables' size, so texts stay where they are.
    texts = docs.select(id_col, text_col).join(F.broadcast(drawn), id_col)
    labelled = stage(texts.select(label_col, text_col), "labelled-texts")
    lexicon = docs.sparkSession.sparkContext.broadcast(learn_lexicon(labelled, text_col, label_col))
    vector = ", ".join(f"_{name} double" for name in FEATURES)

    def make():
        weight = word_weights(lexicon.value)

        def compute(texts: list[bytes]) -> list:
            rows = [features_of(t.decode(), weight) for t in texts]
            return [[r[i] for r in rows] for i in range(len(FEATURES))]

        return compute

    assembler = VectorAssembler(inputCols=[f"_{n}" for n in FEATURES], outputCol="_features")
    docs = without(docs, "score", "predicted")
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("score", "predicted")]
    wanted = assembler.transform(map_text(docs, text_col, make, vector, keep))

    known = map_text(labelled, text_col, make, vector, [label_col])
    known = stage(known.withColumn("_fold", F.floor(F.rand(7) * 5)), "training-features")
    folds = known.groupBy(F.col("_fold") == 0).agg(F.countDistinct(label_col).alias("n")).collect()
    if len(folds) < 2 or min(r["n"] for r in folds) < 2:
        share = known.agg(F.avg(label_col)).first()[0] or 0.0
        scored = wanted.select(*keep, F.lit(float(share)).alias("score"))
    else:
        known = assembler.transform(known)
        trees = GBTClassifier(featuresCol="_features", labelCol=label_col, maxIter=TREES, maxDepth=4, seed=7)
        model = trees.fit(known.filter("_fold <> 0").coalesce(6))
        margin = vector_to_array("rawPrediction")[1]
        held = model.transform(known.filter("_fold = 0")).select(label_col, margin.alias("_margin"))
        curve = IsotonicRegression(featuresCol="_margin", labelCol=label_col, predictionCol="_step").fit(held)
        chance = curve.transform(model.transform(wanted).withColumn("_margin", margin))
        # A little of the trees' own output keeps the order within a step.
        own = 1 / (1 + F.exp(-2 * F.col("_margin")))
        scored = chance.select(*keep, (0.98 * F.col("_step") + 0.02 * own).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
