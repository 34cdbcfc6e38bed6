"""DuckDB SQL equivalents of the ``bayes_models`` queries."""

from patronlens.plans import shared_sql as sql
from patronlens.plans.cleaning_sql import MEAN_IMPUTED
from patronlens.plans.shared_sql import NON_NEGATIVE_ROWS, FEATURE_LIST, MEASURE_LIST
from patronlens.schema import CLASSIFICATION_FEATURES, MEASURES

VALID_CUSTOMERS = (
    f"(SELECT * FROM campaign_customers WHERE {sql.non_negative(MEASURES)})"
)

# Adds the income tertile label, feature vector and train/test flag. Expects a table or CTE named ``used``.
BANDED_CUSTOMERS = f"""
SELECT *, {sql.tertile_band("u.income", "income", "used")} AS label, {MEASURE_LIST} AS x,
       {sql.held_out("id")} AS is_test
FROM used u"""


def fold_accuracies(table: str) -> str:
    """Build a query for the per-fold accuracy of both smoothing values on a classification table."""
    predictions = sql.bayes_predictions(
        "SELECT (setting, trial_fold), smoothing, income, x FROM folded JOIN trials ON fold <> trial_fold",
        "SELECT (setting, trial_fold), row_id, income, x FROM folded JOIN trials ON fold = trial_fold",
    )
    return f"""
    WITH folded AS (SELECT *, {FEATURE_LIST} AS x, {sql.draw("row_id", "fold")} % 5 AS fold FROM {table}),
    trials AS (SELECT *, unnest(range(5)) AS trial_fold FROM (VALUES (1, 0.1), (2, 0.01)) grid (setting, smoothing)),
    folds AS (SELECT setting, trial_fold::INT AS fold, smoothing::DOUBLE AS smoothing, count(*) AS n_rows,
                     count(*) FILTER (prediction = label) AS n_correct, n_correct / n_rows AS accuracy,
                     avg(accuracy) OVER (PARTITION BY setting) AS mean_accuracy
              FROM ({predictions}) JOIN trials ON model = (setting, trial_fold)
              GROUP BY setting, trial_fold, smoothing)
    SELECT *, setting = first(setting) OVER (ORDER BY round(mean_accuracy, 12) DESC, setting) AS is_best FROM folds"""


BAYES_FOLD_ACCURACIES = fold_accuracies(NON_NEGATIVE_ROWS)

BAYES_SUMS_AND_PARAMETERS = f"""
SELECT income AS label, column_name AS feature, count(*) AS n_rows, sum(value)::BIGINT AS feature_sum,
       ln((n_rows + 1) / sum(n_rows + 1) OVER (PARTITION BY column_name)) AS log_prior,
       ln((feature_sum + 1) / sum(feature_sum + 1) OVER (PARTITION BY income)) AS log_weight
FROM (SELECT income, {sql.unpivot(CLASSIFICATION_FEATURES)} FROM {NON_NEGATIVE_ROWS}) GROUP BY income, column_name"""

BAYES_PARAMETERS = f"SELECT * EXCLUDE (feature_sum) FROM ({BAYES_SUMS_AND_PARAMETERS})"

_GLOBAL_MODEL_PREDICTIONS = sql.bayes_predictions(
    "SELECT 0, 1, label, x FROM banded WHERE NOT is_test",
    "SELECT 0, id, label, x FROM banded WHERE is_test",
)
_STORE_MODEL_PREDICTIONS = sql.bayes_predictions(
    "SELECT store_id, 1, label, x FROM banded WHERE NOT is_test",
    "SELECT store_id, id, label, x FROM banded WHERE is_test",
)
_VALID_CUSTOMER_PREDICTIONS = sql.bayes_predictions(
    "SELECT 0, 1, label, x FROM banded",
    f"SELECT 0, id, NULL, {MEASURE_LIST} FROM {VALID_CUSTOMERS}",
)

INCOME_PREDICTABILITY = f"""
WITH used AS (SELECT * REPLACE ({MEAN_IMPUTED.format("income")}) FROM {VALID_CUSTOMERS}),
labeled AS (SELECT * REPLACE (label AS income) FROM ({BANDED_CUSTOMERS})),
banded AS ({sql.balanced("labeled", "id")}),
scored AS ({_GLOBAL_MODEL_PREDICTIONS})
SELECT label, support, "precision", recall, f1, fpr FROM ({sql.class_rates("scored", ["model"])})"""

MISSING_INCOME_BANDS = f"""
WITH used AS (FROM {VALID_CUSTOMERS} WHERE isfinite(income)), banded AS ({BANDED_CUSTOMERS})
SELECT id, prediction, probability FROM campaign_customers LEFT JOIN ({_VALID_CUSTOMER_PREDICTIONS}) ON id = key
WHERE income IS NULL OR NOT isfinite(income)"""

STORE_MODEL_ACCURACY = f"""
WITH used AS (FROM {VALID_CUSTOMERS} WHERE isfinite(income) AND store_id IS NOT NULL), banded AS ({BANDED_CUSTOMERS})
SELECT store_id, n_train, count(*) AS n_test, count(*) FILTER (own.prediction = own.label) AS n_correct_local,
       count(*) FILTER (common.prediction = common.label) AS n_correct_global
FROM ({_STORE_MODEL_PREDICTIONS}) own JOIN ({_GLOBAL_MODEL_PREDICTIONS}) common USING (key)
JOIN (SELECT store_id, count(*) AS n_train FROM banded WHERE NOT is_test GROUP BY ALL) ON store_id = own.model
GROUP BY store_id, n_train"""
