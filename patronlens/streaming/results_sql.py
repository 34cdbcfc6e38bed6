"""DuckDB reference SQL for the streaming queries' results after all input has been processed."""

from patronlens.plans import shared_sql as sql
from patronlens.plans.ingestion_sql import LINES_WITH_STATUS
from patronlens.plans.personas_sql import LATEST_UPDATES
from patronlens.schema import MEASURES, NUMERIC_ATTRIBUTES

_UNPIVOTED_NUMERIC_COLUMNS = sql.unpivot(NUMERIC_ATTRIBUTES, sql.FINITE_OR_NULL)
_STATUSES = ("skipped", "bad_shape", "bad_value", "good")

EXPORT_LINE_COUNTS = f"""
SELECT file_name, count(*) AS n_lines, {sql.format_each("count(*) FILTER (status = '{0}') AS n_{0}", _STATUSES)}
FROM ({LINES_WITH_STATUS}) GROUP BY file_name"""

_PREDICTIONS = sql.bayes_predictions(
    f"SELECT 0, 1, income, {sql.MEASURE_LIST} FROM {sql.LABELED_ROWS} WHERE {sql.non_negative(MEASURES)}",
    f"SELECT 0, update_id, NULL, {sql.MEASURE_LIST} FROM {sql.DISTINCT_UPDATES} WHERE {sql.non_negative(MEASURES)}",
)

UPDATE_INCOME_SCORES = f"""
SELECT update_id, id, prediction, probability FROM {sql.DISTINCT_UPDATES} LEFT JOIN ({_PREDICTIONS}) ON update_id = key"""

DAILY_MODEL_METRICS = f"""
WITH dated AS (SELECT *, scored_at::DATE AS day FROM {sql.LABELED_PREDICTIONS})
SELECT day, model_name, label, support, n_predicted, n_correct, "precision", recall, f1
FROM ({sql.class_rates("dated", ["day", "model_name"])})"""

DAILY_PROFILE = f"""
WITH usual AS (SELECT column_name, favg(value) AS center, stddev_samp(value) AS unit
               FROM (SELECT {_UNPIVOTED_NUMERIC_COLUMNS} FROM campaign_customers) GROUP BY column_name)
SELECT day, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing, min(value) AS min_value,
       max(value) AS max_value, favg(value) AS mean, (mean - center) / nullif(unit, 0) AS drift
FROM (SELECT updated_at::DATE AS day, {_UNPIVOTED_NUMERIC_COLUMNS} FROM {sql.DISTINCT_UPDATES}) LEFT JOIN usual USING (column_name)
GROUP BY day, column_name, center, unit"""

OUTLIER_ALERTS = f"""
SELECT update_id, column_name, id, value, {sql.OUTLIER_SEVERITY} AS severity
FROM (SELECT update_id, id, {_UNPIVOTED_NUMERIC_COLUMNS} FROM {sql.DISTINCT_UPDATES})
JOIN ({sql.quartiles("campaign_customers")}) USING (column_name) WHERE severity IS NOT NULL"""

SEGMENT_MEMBERSHIP = f"""
SELECT id, update_id, persona_id, n_updates
FROM {LATEST_UPDATES} LEFT JOIN ({sql.nearest_persona(LATEST_UPDATES, "id")}) USING (id, update_id, n_updates)"""
