"""Serialize fitted models as small tables, so they can be saved to any storage Spark supports."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from patronlens.llm.factorization import FactorizationMachine
from patronlens.llm.quality_model import QualityModel
from patronlens.llm.tagger import Tagger
from patronlens.runtime.small_tables import collect_bounded, create_local_dataframe

_SCHEMA = "name string, shape array<int>, values array<float>, columns array<string>"


def tagger_to_table(spark: SparkSession, tagger: Tagger) -> DataFrame:
    """Serialize a tagger as one row per weight array."""
    return _arrays_to_table(spark, tagger._asdict())


def tagger_from_table(table: DataFrame) -> Tagger:
    """Deserialize a tagger from the output of ``tagger_to_table``."""
    return Tagger(**_arrays_from_table(table))


def quality_model_to_table(spark: SparkSession, model: QualityModel) -> DataFrame:
    """Serialize a quality model as one row per weight array, with the metadata ``columns`` it reads."""
    arrays = {
        **model.machine._asdict(),
        "means": model.means,
        "deviations": model.deviations,
    }
    return _arrays_to_table(spark, arrays, model.metadata)


def quality_model_from_table(table: DataFrame) -> QualityModel:
    """Deserialize a quality model from the output of ``quality_model_to_table``."""
    arrays = _arrays_from_table(table)
    scaling_stats = arrays.pop("means"), arrays.pop("deviations")
    return QualityModel(
        FactorizationMachine(**arrays),
        tuple(table.select("columns").first()[0]),
        *scaling_stats
    )


def _arrays_to_table(
    spark: SparkSession, arrays: dict[str, np.ndarray], columns: tuple[str, ...] = ()
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [(name, array.shape, array.ravel(), columns) for name, array in arrays.items()],
        _SCHEMA,
    )


def _arrays_from_table(table: DataFrame) -> dict[str, np.ndarray]:
    return {
        row.name: np.array(row.values, np.float32).reshape(row.shape)
        for row in collect_bounded(table, "arrays")
    }
