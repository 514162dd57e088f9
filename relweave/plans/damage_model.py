"""Chance that a bird strike causes damage, learned from the loaded strike reports.

Examples are the raw rows the strike load keeps as incidents (one per rid,
military flights purged). The label is ``damage == 'Caused damage'``.
Features come from the report itself (never ``damage`` or the free-text
``remarks``): wildlife count and size, flight phase and the altitude. Rows whose rid ends in 0 or 1 are held
out: the model never sees them and scores each of them.

The model is a Spark ML pipeline (hashed categories, then
logistic regression); training is distributed over the partitions and the
fitted pipeline is saved next to the scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.plans import strikes
from relweave.session import materialize, work_dir
from relweave.sources.tables import Tables

DAMAGE = "Caused damage"
# Report fields used as categories. Aircraft, model, species and impact were tried as well; with few
# reports per level they add noise rather than signal, so the model keeps the strike's own description.
CATEGORICAL = ["wildlife_struck", "wildlife_size", "flight_phase"]
HOLDOUT_DIGITS = [0, 1]
HASHED_FEATURES = 4096


def category(col):
    """Category text for indexing: blank and missing values become their own named levels."""
    return F.when(col.isNull(), F.lit("<missing>")).when(F.trim(col) == "", F.lit("<blank>")).otherwise(col)


def training_examples(raw: DataFrame) -> DataFrame:
    """Kept, non-military raw rows with label, holdout flag and numeric altitude."""
    ranked = strikes.first_rows_per_rid(strikes.check_reports(raw))
    kept = ranked.filter("first").filter(~strikes.is_military(F.col("airline")))
    feet = strikes.altitude_feet(F.col("altitude_ft"))
    return kept.select(
        F.col("rid_num").alias("rid"),
        *[category(F.col(c)).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(feet, F.lit(0)), F.lit(0)).cast("double")).alias("log_altitude"),
        feet.isNull().cast("double").alias("altitude_missing"),
        F.coalesce(F.col("damage") == DAMAGE, F.lit(False)).cast("double").alias("label"),
        (F.col("rid_num") % 10).isin(HOLDOUT_DIGITS).alias("holdout"))


def damage_pipeline(reg: float = 0.01) -> Pipeline:
    """Categories are hashed into ``HASHED_FEATURES`` places, so free text can't widen the model."""
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="categories", numFeatures=HASHED_FEATURES)
    assembler = VectorAssembler(inputCols=["categories", "log_altitude", "altitude_missing"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=100, tol=1e-7)
    return Pipeline(stages=[hasher, assembler, lr])


def fit_and_score(examples: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on non-holdout rows, save the model when ``model_path`` is given, score the holdout."""
    train = examples.filter(~F.col("holdout"))
    model = damage_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(examples.filter(F.col("holdout")))
    return model, scored.select("rid", vector_to_array("probability")[1].alias("p_damage"), "label")


def holdout_auc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="p_damage", labelCol="label",
                                         metricName="areaUnderROC").evaluate(scored)


def strike_damage_model_job(spark: SparkSession, base: str) -> DataFrame:
    examples = materialize(training_examples(Tables(spark, base).strike_reports))
    _, scored = fit_and_score(examples, work_dir(spark, "damage-model"))
    return scored.select("rid", "p_damage")
