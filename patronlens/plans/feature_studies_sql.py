"""DuckDB SQL equivalents of the ``feature_studies`` queries."""

from itertools import combinations

from patronlens.plans import shared_sql as sql
from patronlens.plans.bayes_models_sql import BANDED_CUSTOMERS, VALID_CUSTOMERS
from patronlens.plans.cleaning_sql import SIGNUP_DATES
from patronlens.schema import CLASSIFICATION_FEATURES

_PAIRS = list(combinations(sorted(CLASSIFICATION_FEATURES), 2))
_CORRELATION = "CASE WHEN min({0[0]}) < max({0[0]}) AND min({0[1]}) < max({0[1]}) THEN corr({0[0]}, {0[1]}) END"
_ACCURACY_AGGREGATES = "count(*) AS n_test, count(*) FILTER (prediction = label) AS n_correct, n_correct / n_test AS accuracy"

CORRELATIONS_BY_CLASS = f"""
SELECT income AS label, unnest([{sql.format_each("{0[0]!r}", _PAIRS)}]) AS feature_a,
       unnest([{sql.format_each("{0[1]!r}", _PAIRS)}]) AS feature_b, count(*) AS n_rows,
       unnest([{sql.format_each(_CORRELATION, _PAIRS)}]) AS correlation
FROM {sql.LABELED_ROWS} GROUP BY income"""

INFORMATION_GAINS = f"""
WITH ranged AS (SELECT *, min(value) OVER whole AS low, max(value) OVER whole - low AS span
                FROM (SELECT income, {sql.unpivot(CLASSIFICATION_FEATURES, "{0}::BIGINT")} FROM {sql.LABELED_ROWS})
                WINDOW whole AS (PARTITION BY column_name)),
bands AS (SELECT column_name, count(*) AS n, entropy(income) AS bits
          FROM ranged GROUP BY column_name, 3 * (value - low) > span, 3 * (value - low) > 2 * span),
gains AS (SELECT column_name AS feature,
                 greatest((SELECT entropy(income) FROM {sql.LABELED_ROWS}) - sum(n * bits) / sum(n), 0) AS gain_bits
          FROM bands GROUP BY column_name)
SELECT *, (rank() OVER (ORDER BY round(gain_bits, 9) DESC))::INT AS place FROM gains"""

_VARIANT_PREDICTIONS = sql.bayes_predictions(
    "SELECT variant, 1, label, x FROM variants WHERE NOT is_test",
    "SELECT variant, key, label, x FROM variants WHERE is_test",
)

ACCURACY_WITHOUT_FEATURE_GROUPS = f"""
WITH removals (variant, names) AS (VALUES
    ('none', ''), ('demographics', 'year_birth|education|marital_status|children'), ('recency', 'recency_days'),
    ('spend', 'spend_.*'), ('channels', 'num_.*'), ('campaigns', 'accepted_cmp.')),
kept AS MATERIALIZED (FROM (SELECT unnest([{sql.format_each("{0!r}", CLASSIFICATION_FEATURES)}]) AS column_name)
                      JOIN removals ON NOT regexp_full_match(column_name, names)),
variants AS (SELECT variant, row_id AS key, income AS label, {sql.held_out("row_id")} AS is_test,
                    list(value::DOUBLE ORDER BY column_name) AS x
             FROM (SELECT row_id, income, {sql.unpivot(CLASSIFICATION_FEATURES)} FROM {sql.NON_NEGATIVE_ROWS})
             JOIN kept USING (column_name) GROUP BY ALL)
SELECT model AS removed_group, (SELECT max(len(x)) FROM variants WHERE variant = model)::INT AS n_features, {_ACCURACY_AGGREGATES}
FROM ({_VARIANT_PREDICTIONS}) GROUP BY model"""

ACCURACY_WITH_SIGNUP_DATE = f"""
WITH used AS (FROM {VALID_CUSTOMERS} JOIN ({SIGNUP_DATES}) USING (id)
              WHERE isfinite(income) AND signup_date IS NOT NULL),
dated AS (SELECT *, signup_date - min(signup_date) OVER () AS days FROM ({BANDED_CUSTOMERS})),
variants AS (SELECT unnest(['without_date', 'with_date']) AS variant, id AS key, label, is_test,
                    unnest([x, list_append(x, days)]) AS x
             FROM dated)
SELECT model AS variant, {_ACCURACY_AGGREGATES} FROM ({_VARIANT_PREDICTIONS}) GROUP BY model"""
