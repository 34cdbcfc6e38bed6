"""DuckDB SQL equivalents of the ``exploration`` queries."""

from patronlens.plans.shared_sql import (
    FINITE_OR_NULL,
    OUTLIER_SEVERITY,
    format_each,
    quartiles,
    unpivot,
)
from patronlens.schema import (
    CAMPAIGN_FLAGS,
    CATEGORICAL_COLUMNS,
    CUSTOMER_SCHEMA,
    NUMERIC_ATTRIBUTES,
)

_CELLS = f"""(
SELECT *, column_name IN ('education', 'marital_status', 'dt_customer', 'remarks') AS is_text,
       CASE WHEN is_text OR isfinite(try_cast(value AS DOUBLE)) THEN value END AS present
FROM (SELECT {unpivot(CUSTOMER_SCHEMA.names, "{0}::VARCHAR")}
      FROM (SELECT * REPLACE (CASE WHEN income = 0 THEN 0 ELSE income END AS income) FROM campaign_customers)))"""

_NUMERIC_VALUES = (
    f"(SELECT {unpivot(NUMERIC_ATTRIBUTES, FINITE_OR_NULL)} FROM campaign_customers)"
)

CUSTOMER_PROFILE = f"""
SELECT column_name, count(*) AS n_rows, count(present) AS n_present, count(DISTINCT present) AS n_distinct,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS stddev
FROM (SELECT *, CASE WHEN NOT is_text AND column_name NOT IN ('id', 'store_id') THEN present::DOUBLE END AS x
      FROM {_CELLS})
GROUP BY column_name"""

CUSTOMER_PREVIEW = "SELECT * FROM campaign_customers ORDER BY id LIMIT 20"

MISSING_VALUES = f"""
SELECT column_name, count(*) - count(value) AS n_null, count(value) - count(present) AS n_not_finite,
       count(*) FILTER (trim(value, ' ') = '') AS n_blank,
       n_null + n_not_finite + n_blank AS n_missing, n_missing / count(*) AS missing_share
FROM {_CELLS} GROUP BY column_name"""

VALUE_FREQUENCIES = f"""
SELECT column_name, value, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share
FROM {_CELLS}
WHERE value IS NOT NULL
  AND column_name IN ({format_each("{0!r}", ["store_id", *CATEGORICAL_COLUMNS, "children", "complain", *CAMPAIGN_FLAGS])})
GROUP BY column_name, value"""

NUMERIC_HISTOGRAMS = f"""
WITH bins AS (
    SELECT column_name, bin::INT AS bin,
           low + bin * (high - low) / 16 AS lower_edge, low + (bin + 1) * (high - low) / 16 AS upper_edge
    FROM (SELECT column_name, min(value) AS low, max(value) AS high, unnest(range(16)) AS bin
          FROM {_NUMERIC_VALUES} WHERE value IS NOT NULL GROUP BY column_name))
SELECT bins.*, count(value) AS n_rows
FROM bins LEFT JOIN (FROM {_NUMERIC_VALUES} WHERE value IS NOT NULL) numbers
  ON bins.column_name = numbers.column_name AND (value > lower_edge OR bin = 0) AND (value <= upper_edge OR bin = 15)
GROUP BY ALL"""

COLUMN_ENTROPY = f"""
WITH shares AS (SELECT column_name, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS p
                FROM {_CELLS} WHERE present IS NOT NULL GROUP BY column_name, present)
SELECT column_name, count(p) AS n_distinct, coalesce(sum(p * log2(1 / p)), 0) AS entropy_bits, max(p) AS top_share
FROM (SELECT unnest([{format_each("{0!r}", CUSTOMER_SCHEMA.names[1:])}]) AS column_name) LEFT JOIN shares USING (column_name)
GROUP BY column_name"""

OUTLIER_FENCES = f"""
SELECT column_name, q1, q3, count(*) FILTER ({OUTLIER_SEVERITY} = 'outlier') AS n_outliers,
       count(*) FILTER ({OUTLIER_SEVERITY} = 'extreme') AS n_extreme
FROM {_NUMERIC_VALUES} JOIN ({quartiles("campaign_customers")}) USING (column_name) GROUP BY column_name, q1, q3"""

STORE_INCOME_OUTLIERS = f"""
WITH incomes AS (SELECT id, store_id, income AS value FROM campaign_customers WHERE isfinite(income)),
stores AS (SELECT store_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
           FROM incomes GROUP BY store_id)
SELECT id, store_id, value AS income, q1, q3, {OUTLIER_SEVERITY} AS severity
FROM incomes JOIN stores USING (store_id) WHERE severity IS NOT NULL"""
