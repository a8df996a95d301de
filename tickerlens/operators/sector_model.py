"""Predicting a company's sector from its name, industry and exchange.

The voting fill leaves a sector missing when no other share class of the
company knows it. This model learns the sector from text instead: the words
of the name and industry, the whole industry and the exchange become tokens,
hashed into a sparse count vector, and a multinomial naive Bayes classifier
is trained on companies whose sector is known. Training is one distributed
aggregation pass (per-class token counts); prediction is a projection. The
model only fills sectors that are still missing; known and voted sectors stay.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 16


def with_text(companies: DataFrame) -> DataFrame:
    """A text column of name words, industry words, the whole industry and the exchange."""
    whole_industry = F.concat(F.lit("industry_"), F.regexp_replace(F.lower(F.col("industry")), "[^a-z0-9]+", "_"))
    exchange = F.concat(F.lit("exchange_"), F.lower(F.col("exchange")))
    return companies.withColumn(
        "_text",
        F.concat_ws(" ", F.col("name"), F.col("industry"), whole_industry, exchange),
    )


def fit_sector_model(known: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fits the text features and classifier on companies whose sector is known.

    Labels are indexed only for training; the returned model maps text to
    ``predicted_sector`` and needs no sector column, so it scores any row.
    """
    train = with_text(known.where(F.col("sector").isNotNull()))
    indexer = StringIndexer(inputCol="sector", outputCol="_label").fit(train)
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[^A-Za-z0-9_]+", toLowercase=True)
    counts = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=HASH_FEATURES)
    featured = counts.transform(tokens.transform(indexer.transform(train)))
    classifier = NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=smoothing, modelType="multinomial")
    bayes = classifier.fit(featured)
    names = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=indexer.labels)
    return PipelineModel(stages=[tokens, counts, bayes, names])


def predict_sectors(model: PipelineModel, companies: DataFrame) -> DataFrame:
    """Adds ``predicted_sector`` and ``confidence`` (the winning class probability)."""
    return (
        model.transform(with_text(companies))
        .withColumn("confidence", F.array_max(vector_to_array("probability")))
        .drop("_text", "_tokens", "_features", "rawPrediction", "probability", "prediction")
    )


def fill_with_model(cleaned: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Cleaned companies with sectors still missing filled by the model.

    Returns the company columns plus ``sector_source`` ('given' for a sector
    the voting fill produced or kept, 'model' for a prediction) and
    ``confidence`` for predictions.
    """
    model = model or fit_sector_model(cleaned)
    missing = cleaned.where(F.col("sector").isNull())
    predicted = predict_sectors(model, missing).select(
        "ticker",
        "exchange",
        "name",
        F.col("predicted_sector").alias("sector"),
        "industry",
        F.lit("model").alias("sector_source"),
        "confidence",
    )
    given = cleaned.where(F.col("sector").isNotNull()).select(
        "ticker", "exchange", "name", "sector", "industry", F.lit("given").alias("sector_source"),
        F.lit(None).cast("double").alias("confidence"),
    )
    return given.unionByName(predicted)
