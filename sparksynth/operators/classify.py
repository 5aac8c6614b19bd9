"""Which generator made a value: a Spark ML pipeline over value shapes.

Features come from built-in column functions (trimmed value, its character
class shape, character trigrams of both, and a few markers), hashed into a
sparse vector; a multinomial naive Bayes model learns the generator method in
one aggregation pass. Training and scoring are distributed Spark ML jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
# How many times each shape marker counts against one character trigram.
MARKER_WEIGHT = 4


def shape(v: Column) -> Column:
    """Upper-case letters as A, lower-case as a, digits as 9, other characters kept."""
    s = F.regexp_replace(v, r"\p{Lu}", "A")
    s = F.regexp_replace(s, r"\p{Ll}", "a")
    return F.regexp_replace(s, r"\p{N}", "9")


def with_features(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``chars`` and ``shape_chars`` (arrays of one-character strings) and ``markers``."""
    v = F.trim(F.col(value))
    sh = shape(v)
    runs = F.regexp_replace(sh, r"(.)\1+", "$1+")
    length_bucket = F.concat(F.lit("len:"), F.least(F.length(v), F.lit(40)).cast("string"))
    words = F.concat(F.lit("words:"), F.least(F.size(F.split(v, " ")), F.lit(12)).cast("string"))
    markers = F.array(length_bucket, words, F.concat(F.lit("runs:"), runs),
                      F.concat(F.lit("head:"), F.substring(sh, 1, 3)),
                      F.concat(F.lit("tail:"), F.substring(sh, -3, 3)))
    lowered = F.concat(F.lit("^"), F.lower(v), F.lit("$"))
    return df.select("*", F.split(lowered, "").alias("chars"),
                     F.split(F.concat(F.lit("^"), sh, F.lit("$")), "").alias("shape_chars"),
                     markers.alias("markers"))


def _tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", F.concat(
        F.transform("c3", lambda t: F.concat(F.lit("c:"), t)),
        F.transform("s3", lambda t: F.concat(F.lit("s:"), t)),
        F.transform("s4", lambda t: F.concat(F.lit("S:"), t)),
        *[F.col("markers")] * MARKER_WEIGHT))


def fit(labelled: DataFrame, value: str = "value", label: str = "method") -> PipelineModel:
    """Train on rows with a non-null label."""
    feats = _tokens(_ngrams(with_features(labelled.filter(F.col(label).isNotNull()), value)))
    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc"),
        NaiveBayes(modelType="multinomial", smoothing=0.1),
    ])
    return pipe.fit(feats)


def _ngrams(df: DataFrame) -> DataFrame:
    df = NGram(n=3, inputCol="chars", outputCol="c3").transform(df)
    df = NGram(n=3, inputCol="shape_chars", outputCol="s3").transform(df)
    return NGram(n=4, inputCol="shape_chars", outputCol="s4").transform(df)


def predict(model: PipelineModel, df: DataFrame, value: str = "value", out: str = "predicted") -> DataFrame:
    """``df`` with the predicted method name in ``out``."""
    scored = model.transform(_tokens(_ngrams(with_features(df, value))))
    labels = model.stages[1].labels
    named = IndexToString(inputCol="prediction", outputCol=out, labels=labels).transform(scored)
    return named.drop("chars", "shape_chars", "markers", "c3", "s3", "s4", "tokens", "features",
                      "rawPrediction", "probability", "prediction")
