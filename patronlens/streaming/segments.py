"""Streaming jobs that maintain segment membership and segment centers from the update feed."""

import warnings
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, struct, to_date

from patronlens.functions.values import all_not_null
from patronlens.operators.centers import Centers, sum_by_nearest_center
from patronlens.plans.inputs import persona_centers, run_on_tables
from patronlens.runtime.execution import cached
from patronlens.runtime.small_tables import collect_bounded, create_local_dataframe
from patronlens.schema import CUSTOMER_UPDATE_SCHEMA, MEASURES, UPDATE_ORDER
from patronlens.sources.commits import VersionedTable, load_or_compute
from patronlens.sources.tables import read_table
from patronlens.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    read_feed,
    run_stream,
    upsert_stream,
    deduplicate_stream,
)

# A persona's initial weight, as an equivalent number of records. It decays at the same rate as record weights.
PERSONA_WEIGHT = 10.0

# Centers converge in tens of iterations. This limit only guards against endless oscillation from rounding errors.
MAX_PASSES_PER_BATCH = 10_000


def track_membership(
    spark: SparkSession,
    input_path: str,
    personas_path: str,
    output_path: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``membership`` table: each customer's nearest persona as of their latest update.

    An out-of-order update is counted but does not overwrite a newer one. The first run saves the
    ``personas``, so all customers are compared against the same snapshot.
    """
    personas = load_or_compute(
        spark, f"{output_path}/personas", lambda: read_table(spark, personas_path)
    )
    updates = read_feed(spark, input_path, CUSTOMER_UPDATE_SCHEMA, pace).filter(
        col("id").isNotNull()
    )
    assigned = persona_centers(personas).assign(updates, "persona_id")
    membership = (
        deduplicate_stream(
            assigned.select("id", *UPDATE_ORDER, "persona_id"), ["update_id"]
        )
        .groupBy("id")
        .agg(
            F.max(struct(*UPDATE_ORDER, "persona_id")).alias("latest"),
            count("*").alias("n_updates"),
        )
        .select("id", "latest.update_id", "latest.persona_id", "n_updates")
    )
    return upsert_stream(membership, ["id"], output_path, "membership", pace)


def track_centers(
    spark: SparkSession,
    input_path: str,
    personas_path: str,
    output_path: str,
    half_life_days: float = 14.0,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the segment ``centers`` with streaming k-means, initialized from the personas.

    Each batch's records are assigned to their nearest center, which moves to the weighted mean of all records
    assigned to it so far. A record's weight halves for every ``half_life_days`` of age relative to the
    newest record, so late records are weighted by event time. Every batch commits a new version.
    """
    table = VersionedTable(spark, f"{output_path}/centers")
    if not table.next_version():
        personas = persona_centers(read_table(spark, personas_path))
        table.replace(
            FadingCenters(
                personas, dict.fromkeys(personas.points, PERSONA_WEIGHT)
            ).table(spark)
        )

    def update_centers(batch_df: DataFrame, batch_id: int) -> None:
        # Version 0 holds the personas. A replayed batch restarts from the version preceding its own.
        state = FadingCenters.from_table(table.read(before=batch_id + 1))
        with cached(batch_df) as records:
            table.replace(
                state.absorb(records, half_life_days).table(spark), batch_id + 1
            )

    updates = read_feed(spark, input_path, CUSTOMER_UPDATE_SCHEMA, pace).filter(
        all_not_null(MEASURES)
    )
    dated_updates = updates.select(
        "update_id", to_date("updated_at").alias("day"), *MEASURES
    )
    unique_updates = deduplicate_stream(dated_updates, ["update_id"])
    run_stream(
        spark,
        unique_updates.writeStream.foreachBatch(update_centers),
        output_path,
        pace,
    )
    return table.read()


def stream_segment_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update, its persona and the update count for each customer in the update feed."""
    return run_on_tables(
        track_membership, spark, data_dir, "customer_updates", "personas"
    )


def stream_online_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each persona's center and accumulated weight after processing the update feed."""
    return run_on_tables(track_centers, spark, data_dir, "customer_updates", "personas")


@dataclass(frozen=True)
class FadingCenters:
    """Segment centers and their exponentially decayed weights, as of the latest event date seen."""

    centers: Centers
    weights: dict[int, float]
    as_of: date | None = None

    @classmethod
    def from_table(cls, df: DataFrame) -> "FadingCenters":
        """Restore the state from a DataFrame produced by ``table``."""
        rows = sorted(collect_bounded(df, "center coordinates"))
        coordinates = {(row.persona_id, row.measure): row.center for row in rows}
        weights = {row.persona_id: row.weight for row in rows}
        points = {
            segment: np.array([coordinates[segment, name] for name in MEASURES])
            for segment in weights
        }
        return cls(Centers(MEASURES, points), weights, rows[0].as_of)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the state as a DataFrame with one row per segment and measure."""
        rows = [
            (segment, name, coordinate, self.weights[segment], self.as_of)
            for segment, point in self.centers.points.items()
            for name, coordinate in zip(MEASURES, point, strict=True)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "persona_id bigint, measure string, center double, weight double, as_of date",
        )

    def absorb(self, records: DataFrame, half_life_days: float) -> "FadingCenters":
        """Return the state updated with a batch of records that have ``day`` and the measure columns.

        A large batch can shift the centers significantly, so its records are reassigned to their nearest centers
        until convergence. Warns if the centers do not converge within ``MAX_PASSES_PER_BATCH`` iterations.
        """
        latest_day = records.agg(F.max("day")).first()[0]
        if latest_day is None:
            return self
        decayed = self._faded_to(
            max(latest_day, self.as_of or latest_day), half_life_days
        )
        weighted = records.withColumn(
            "weight", F.pow(0.5, datediff(lit(decayed.as_of), "day") / half_life_days)
        )

        state = decayed
        for _ in range(MAX_PASSES_PER_BATCH):
            previous = state
            state = decayed._pulled(
                sum_by_nearest_center(weighted, state.centers, "weight")
            )
            if np.allclose(
                list(state.centers.points.values()),
                list(previous.centers.points.values()),
                rtol=1e-10,
            ):
                return state
        warnings.warn(
            f"The centers did not settle in {MAX_PASSES_PER_BATCH} passes",
            RuntimeWarning,
            stacklevel=2,
        )
        return state

    def _faded_to(self, day: date, half_life_days: float) -> "FadingCenters":
        decay_factor = 0.5 ** ((day - (self.as_of or day)).days / half_life_days)
        return FadingCenters(
            self.centers,
            {
                segment: weight * decay_factor
                for segment, weight in self.weights.items()
            },
            day,
        )

    def _pulled(
        self, segment_sums: dict[int, tuple[float, np.ndarray]]
    ) -> "FadingCenters":
        points = dict(self.centers.points)
        weights = dict(self.weights)
        for segment, (batch_weight, weighted_sum) in segment_sums.items():
            if batch_weight > 0:
                points[segment] = (
                    weights[segment] * points[segment] + weighted_sum
                ) / (weights[segment] + batch_weight)
                weights[segment] += batch_weight
        return FadingCenters(
            Centers(self.centers.features, points), weights, self.as_of
        )
