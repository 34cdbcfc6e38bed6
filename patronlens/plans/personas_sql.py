"""DuckDB reference SQL for the ``personas`` queries that have exact expected results."""

from patronlens.plans.segmentation_sql import row_silhouettes
from patronlens.plans.shared_sql import DISTINCT_UPDATES, nearest_persona, unpivot
from patronlens.schema import BUYING_MEASURES, CAMPAIGN_FLAGS

_CUSTOMERS = f"({nearest_persona('campaign_customers', 'id')})"
_CLUSTERING_ROWS = f"({nearest_persona('clustering_rows', 'row_id')})"
_PERSONA_GROUPS = (
    f"SELECT *, 'persona' AS column_name, persona_id AS value FROM {_CLUSTERING_ROWS}"
)

LATEST_UPDATES = f"""(
SELECT *, count(*) OVER (PARTITION BY id) AS n_updates FROM {DISTINCT_UPDATES} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1)"""

NEAREST_PERSONAS = f"""
SELECT id, persona_id, persona_name, sqrt(squared_distance) AS distance
FROM campaign_customers LEFT JOIN {_CUSTOMERS} USING (id)"""

CUSTOMER_SILHOUETTES = f"""
SELECT row_id, value AS persona_id, neighbor AS neighbor_persona_id, silhouette
FROM ({row_silhouettes(_PERSONA_GROUPS)})"""

BUYING_BY_PERSONA_AND_INCOME = f"""
SELECT persona_id, income, column_name AS measure, value, count(*) AS n_customers,
       n_customers / sum(n_customers) OVER cell AS share,
       sum(value * n_customers) OVER cell / sum(n_customers) OVER cell AS mean_value
FROM (SELECT persona_id, income, {unpivot(BUYING_MEASURES)} FROM {_CLUSTERING_ROWS})
GROUP BY persona_id, income, column_name, value
WINDOW cell AS (PARTITION BY persona_id, income, column_name)"""

CAMPAIGN_RESPONSE = f"""
SELECT persona_id, right(column_name, 1)::INT AS campaign, count(*) AS n_customers,
       count(*) FILTER (value = 1) AS n_accepted, n_accepted / n_customers AS rate,
       rate / nullif(sum(n_accepted) OVER offer / sum(n_customers) OVER offer, 0) AS lift
FROM (SELECT persona_id, {unpivot(CAMPAIGN_FLAGS)} FROM {_CUSTOMERS}) WHERE value IN (0, 1)
GROUP BY persona_id, column_name
WINDOW offer AS (PARTITION BY column_name)"""

PERSONA_TRANSITIONS = f"""
SELECT earlier.persona_id AS from_persona_id, later.persona_id AS to_persona_id, count(*) AS n_customers,
       n_customers / sum(n_customers) OVER (PARTITION BY earlier.persona_id) AS share
FROM {_CUSTOMERS} earlier JOIN ({nearest_persona(LATEST_UPDATES, "id")}) later USING (id)
GROUP BY earlier.persona_id, later.persona_id"""
