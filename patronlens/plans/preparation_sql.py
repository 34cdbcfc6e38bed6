"""DuckDB reference SQL for the ``preparation`` queries."""

from patronlens.plans.cleaning_sql import MEAN_IMPUTED, EQUAL_WIDTH_BAND
from patronlens.plans.shared_sql import (
    FINITE_OR_NULL,
    OUTLIER_SEVERITY,
    DISTINCT_UPDATES,
    balanced,
    format_each,
    quartiles,
    unpivot,
    tertile_band,
)
from patronlens.schema import (
    CAMPAIGN_FLAGS,
    CATEGORICAL_COLUMNS,
    MEASURES,
    NUMERIC_ATTRIBUTES,
)

_CATEGORY_CODE_LOOKUP = """(SELECT level_no FROM category_levels
    WHERE attribute = '{0}' AND level_name = lower(trim(r.{0}, ' '))) AS {0}"""
_MODE_IMPUTED_CODE = """coalesce({0}, (
    SELECT {0} FROM coded WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)) AS {0}"""
_CUSTOMER_MEAN_IMPUTED = f"coalesce({FINITE_OR_NULL}, (SELECT favg({FINITE_OR_NULL}) FROM campaign_customers)) AS {{0}}"

CLASSIFICATION_TABLE = f"""
WITH coded AS (SELECT * REPLACE ({format_each(_CATEGORY_CODE_LOOKUP, CATEGORICAL_COLUMNS)}) FROM campaign_customers r),
filled AS (SELECT id, {format_each(MEAN_IMPUTED, NUMERIC_ATTRIBUTES + CAMPAIGN_FLAGS)}, {format_each(_MODE_IMPUTED_CODE, CATEGORICAL_COLUMNS)}
           FROM coded),
outlying AS (SELECT id FROM (SELECT id, {unpivot(NUMERIC_ATTRIBUTES)} FROM filled)
             JOIN ({quartiles("filled")}) USING (column_name) WHERE {OUTLIER_SEVERITY} IS NOT NULL)
SELECT id, {EQUAL_WIDTH_BAND.format("year_birth")} AS year_birth, education, marital_status,
       {EQUAL_WIDTH_BAND.format("income")} AS income, {format_each("{0}", MEASURES + CAMPAIGN_FLAGS)}
FROM filled ANTI JOIN outlying USING (id)"""

CLUSTERING_TABLE = f"""
WITH prepared AS ({CLASSIFICATION_TABLE})
SELECT * EXCLUDE ({format_each("{0}", CAMPAIGN_FLAGS)}) FROM ({balanced("prepared", "id")})"""

PREPARED_UPDATES = f"""
SELECT update_id, id, {tertile_band("u.year_birth", "year_birth", "campaign_customers")} AS year_birth,
       education, marital_status, {tertile_band("u.income", "income", "campaign_customers")} AS income,
       {format_each("{0}", MEASURES)}
FROM (SELECT update_id, id, {format_each(_CATEGORY_CODE_LOOKUP, CATEGORICAL_COLUMNS)}, {format_each(_CUSTOMER_MEAN_IMPUTED, NUMERIC_ATTRIBUTES)}
      FROM {DISTINCT_UPDATES} r) u"""
