"""What the queries of ``cleaning`` return, in DuckDB SQL."""

from patronlens.plans.exploration_sql import COLUMN_ENTROPY
from patronlens.plans.shared_sql import (
    FINITE_OR_NULL,
    OUTLIER_SEVERITY,
    format_each,
    quartiles,
    unpivot,
    tertile_band,
)
from patronlens.schema import CATEGORICAL_COLUMNS, MEASURES, NUMERIC_ATTRIBUTES

_DATE_PATTERNS = {
    "yyyy-MM-dd": "%Y-%m-%d",
    "dd-MM-yyyy": "%d-%m-%Y",
    "dd/MM/yyyy": "%d/%m/%Y",
    "MM/dd/yyyy": "%m/%d/%Y",
}
# A text is written exactly in a format if writing its date in that format gives the text again.
_DATE_PARSE_ATTEMPTS = " UNION ALL ".join(
    f"""SELECT id, {place} AS place, '{name}' AS name, try_strptime(text, '{pattern}')::DATE AS day
        FROM texts WHERE year(day) >= 1 AND len(text) = 10 AND strftime(day, '{pattern}') = text"""
    for place, (name, pattern) in enumerate(_DATE_PATTERNS.items())
)

SIGNUP_DATES = f"""
WITH texts AS (SELECT id, trim(dt_customer, ' ') AS text FROM campaign_customers)
SELECT id, arg_min(day, place) AS signup_date, arg_min(name, place) AS matched_format
FROM texts LEFT JOIN ({_DATE_PARSE_ATTEMPTS}) USING (id) GROUP BY id"""

MEAN_IMPUTED = f"coalesce({FINITE_OR_NULL}, favg({FINITE_OR_NULL}) OVER ()) AS {{0}}"
_MODE_IMPUTED = """CASE WHEN trim({0}, ' ') <> '' THEN {0} ELSE (
    SELECT {0} FROM campaign_customers WHERE trim({0}, ' ') <> '' GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)
    END AS {0}"""
_N_MISSING_NUMERIC = format_each(
    "(NOT coalesce(isfinite(c.{0}::DOUBLE), false))::INT", NUMERIC_ATTRIBUTES, " + "
)
_N_MISSING_TEXT = format_each(
    "(coalesce(trim(c.{0}, ' '), '') = '')::INT", CATEGORICAL_COLUMNS, " + "
)

IMPUTED_CUSTOMERS = f"""
SELECT id, {MEAN_IMPUTED.format("year_birth")}, {format_each(_MODE_IMPUTED, CATEGORICAL_COLUMNS)},
       {format_each(MEAN_IMPUTED, ["income", *MEASURES])}, {_N_MISSING_NUMERIC} + {_N_MISSING_TEXT} AS n_filled
FROM campaign_customers c"""

OUTLIER_FLAGS = f"""
SELECT id, count(*) FILTER ({OUTLIER_SEVERITY} = 'outlier') > 0 AS is_outlier,
       count(*) FILTER ({OUTLIER_SEVERITY} = 'extreme') > 0 AS is_extreme
FROM (SELECT id, {unpivot(NUMERIC_ATTRIBUTES, FINITE_OR_NULL)} FROM campaign_customers)
JOIN ({quartiles("campaign_customers")}) USING (column_name) GROUP BY id"""

EQUAL_WIDTH_BAND = """({0} > min({0}) OVER () + (max({0}) OVER () - min({0}) OVER ()) / 3)::INT
    + ({0} > min({0}) OVER () + 2 * (max({0}) OVER () - min({0}) OVER ()) / 3)::INT"""

EQUAL_WIDTH_BAND_COUNTS = f"""
WITH outlying AS (SELECT id FROM (SELECT id, {unpivot(["year_birth", "income"], FINITE_OR_NULL)} FROM campaign_customers)
                  JOIN ({quartiles("campaign_customers")}) USING (column_name) WHERE {OUTLIER_SEVERITY} IS NOT NULL),
banded AS (SELECT *, {EQUAL_WIDTH_BAND.format("year_birth")} AS year_birth_band, {EQUAL_WIDTH_BAND.format("amount")} AS income_band
           FROM (SELECT *, {FINITE_OR_NULL.format("income")} AS amount FROM campaign_customers ANTI JOIN outlying USING (id)))
SELECT year_birth_band, income_band, count(*) AS n_customers, min(year_birth) AS first_year,
       max(year_birth) AS last_year, min(amount) AS min_income, max(amount) AS max_income
FROM banded GROUP BY ALL"""

INCOME_TERTILE_BANDS = f"""
SELECT id, {tertile_band("c.value", "income", "campaign_customers")} AS income_band
FROM (SELECT id, {FINITE_OR_NULL.format("income")} AS value FROM campaign_customers) c"""

_NORMALIZED_CATEGORIES = format_each(
    "lower(nullif(trim({0}, ' '), '')) AS {0}", CATEGORICAL_COLUMNS
)
_CODES = format_each(
    "CASE WHEN {0} IS NOT NULL THEN dense_rank() OVER (ORDER BY {0}) - 1 END::INT AS {0}_code",
    CATEGORICAL_COLUMNS,
)

CATEGORY_CODES = f"SELECT id, {_CODES} FROM (SELECT id, {_NORMALIZED_CATEGORIES} FROM campaign_customers)"

COLUMN_PRUNING_STATUS = f"""
SELECT task, column_name,
       CASE WHEN n_distinct <= 1 THEN 'constant' WHEN entropy_bits < bits THEN 'low_entropy' ELSE 'kept' END AS verdict
FROM (SELECT *, unnest(['classification', 'clustering']) AS task, unnest([0.15, 0.5]) AS bits
      FROM ({COLUMN_ENTROPY}))"""
