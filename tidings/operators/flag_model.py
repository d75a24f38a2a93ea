"""Learning the route flag from message text, to route messages that arrive without one.

Features are letter counts by script - Hebrew, Arabic and Latin - computed
by built-in string expressions on executors. A multinomial naive Bayes model
from Spark ML is fitted in one aggregation pass over every labelled,
non-held-out row, and then scores every row with text, flagged or not.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters that tell the routes apart, as Java regular-expression classes:
# the Hebrew block U+0590..U+05FF, the Arabic block U+0600..U+06FF, and the
# Latin letters A-Z and a-z.
HEBREW_CLASS = r"\x{0590}-\x{05FF}"
ARABIC_CLASS = r"\x{0600}-\x{06FF}"
LATIN_CLASS = "A-Za-z"
# Rows whose seq is a multiple of this are held out of training, to measure accuracy.
HOLDOUT_EVERY = 5

FEATURES = ["hebrew_letters", "arabic_letters", "latin_letters"]


def letter_count(text: Column, letters: str) -> Column:
    """How many characters of ``text`` fall in the class ``letters``.

    Deleting every run of other characters and measuring what is left takes
    one regular-expression pass.
    """
    kept = F.regexp_replace(text, f"[^{letters}]+", "")
    return F.coalesce(F.char_length(kept), F.lit(0)).cast("double")


def script_features(messages: DataFrame) -> DataFrame:
    """Add the letter counts of ``text`` by script (0 for null text)."""
    text = F.col("text")
    return messages.select(
        "*",
        letter_count(text, HEBREW_CLASS).alias("hebrew_letters"),
        letter_count(text, ARABIC_CLASS).alias("arabic_letters"),
        letter_count(text, LATIN_CLASS).alias("latin_letters"),
    )


def holdout(messages: DataFrame) -> Column:
    return F.pmod(F.col("seq"), F.lit(HOLDOUT_EVERY)) == 0


def fit_flag_model(messages: DataFrame) -> PipelineModel:
    """Fit the flag model on labelled, non-held-out rows with text."""
    train = (messages.filter(F.col("text").isNotNull() & F.col("is_hebrew").isNotNull() & ~holdout(messages))
             .select("text", F.col("is_hebrew").cast("double").alias("label")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=1.0),
    ])
    return pipeline.fit(script_features(train))


def predict_flags(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """seq and the predicted flag of every row with text."""
    scored = model.transform(script_features(messages.filter(F.col("text").isNotNull()).select("seq", "text")))
    return scored.select("seq", (F.col("prediction") > 0.5).alias("predicted"))


def infer_missing_flag(messages: DataFrame) -> DataFrame:
    """Fit on the labelled training rows, then predict a flag for every row with text."""
    return predict_flags(fit_flag_model(messages), messages)


def holdout_accuracy(messages: DataFrame, predictions: DataFrame) -> DataFrame:
    """Share of held-out labelled rows whose prediction equals the flag."""
    truth = messages.filter(holdout(messages) & F.col("is_hebrew").isNotNull() & F.col("text").isNotNull())
    joined = truth.select("seq", "is_hebrew").join(predictions, "seq")
    return joined.agg(F.avg((F.col("predicted") == F.col("is_hebrew")).cast("double")).alias("accuracy"),
                      F.count(F.lit(1)).alias("rows"))
