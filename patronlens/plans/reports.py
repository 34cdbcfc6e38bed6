"""Run any batch query by name and save the result."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronlens.plans import (
    balancing,
    bayes_models,
    classification,
    cleaning,
    evaluation,
    exploration,
    feature_studies,
    ingestion,
    onboarding,
    personas,
    preparation,
    segmentation,
    study,
    trees,
)
from patronlens.sources.files import require_empty_folder
from patronlens.sources.tables import write_csv, write_table

_MODULES = (
    *(ingestion, exploration, cleaning, preparation, balancing),
    *(classification, trees, bayes_models, feature_studies, evaluation),
    *(segmentation, personas, onboarding, study),
)


def batch_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the batch modules' public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def write_report(
    spark: SparkSession, query: str, data_dir: str, output_path: str, csv: bool = False
) -> DataFrame:
    """Run a query, such as ``roc_auc``, on the tables in ``data_dir`` and write its result under the query's name."""
    queries = batch_queries()
    if query not in queries:
        raise ValueError(f"Unknown query {query!r}; use one of {', '.join(queries)}")
    path = f"{output_path}/{query}"
    require_empty_folder(spark, path)
    return (write_csv if csv else write_table)(queries[query](spark, data_dir), path)
