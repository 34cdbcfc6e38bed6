"""Save and load classifiers together with their feature lists."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from patronlens.operators.bayes import BayesModel
from patronlens.operators.classifiers import Classifier
from patronlens.sources.files import exists


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save a tree or forest as a standard MLlib pipeline, or a naive Bayes model as a table of its parameters."""
    if isinstance(model, BayesModel):
        model.table(spark).write.parquet(path)
    else:
        model.save(path)


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a classifier saved by ``save_classifier``."""
    if exists(spark, f"{path}/stages"):
        return PipelineModel.load(path)
    return BayesModel.from_table(spark.read.parquet(path))
