"""DuckDB SQL equivalent of the naive Bayes query in ``classification``."""

from patronlens.plans import shared_sql as sql
from patronlens.plans.bayes_models_sql import fold_accuracies

_PREDICTIONS = sql.bayes_predictions(
    f"SELECT 0, (FROM winner), income, {sql.FEATURE_LIST} FROM train",
    f"SELECT 0, row_id, income, {sql.FEATURE_LIST} FROM kept WHERE {sql.held_out('row_id')}",
)

TUNED_BAYES_REPORT = f"""
WITH kept AS ({sql.balanced(sql.NON_NEGATIVE_ROWS, "row_id")}),
train AS (FROM kept WHERE NOT {sql.held_out("row_id")}),
winner AS (SELECT DISTINCT smoothing FROM ({fold_accuracies("train")}) WHERE is_best),
scored AS ({_PREDICTIONS})
SELECT label, (FROM winner) AS smoothing, support, predicted_0, predicted_1, predicted_2, "precision", recall, f1, fpr
FROM ({sql.class_rates("scored", ["model"])})"""
