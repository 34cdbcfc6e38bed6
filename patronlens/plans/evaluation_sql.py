"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from patronlens.plans.shared_sql import LABELED_PREDICTIONS, class_rates, format_each

_CLASS_RATES = f"({class_rates(LABELED_PREDICTIONS, ['model_name'])})"
_TOTALS = "sum(support)::BIGINT AS n_rows, sum(n_correct) / n_rows AS accuracy"
_WEIGHTED_METRIC = 'sum(support * "{0}") / n_rows AS weighted_{0}'

CONFUSION_MATRIX = f"""
WITH truths AS (SELECT DISTINCT model_name, label FROM {LABELED_PREDICTIONS}),
guesses AS (SELECT model_name, prediction FROM {LABELED_PREDICTIONS} UNION FROM truths)
SELECT model_name, label, prediction, count(prediction_id) AS n_rows
FROM truths JOIN guesses USING (model_name) LEFT JOIN {LABELED_PREDICTIONS} USING (model_name, label, prediction) GROUP BY ALL"""

PER_CLASS_METRICS = f'SELECT model_name, label, support, "precision", recall, recall AS tpr, fpr, f1 FROM {_CLASS_RATES}'

WEIGHTED_METRICS = f"""
SELECT model_name, {_TOTALS}, {format_each(_WEIGHTED_METRIC, ["precision", "recall", "f1", "fpr"])}
FROM {_CLASS_RATES} GROUP BY model_name"""

STORE_SCORECARD = f"""
SELECT store_id, model_name, {_TOTALS}, {_WEIGHTED_METRIC.format("f1")},
       (rank() OVER (PARTITION BY store_id ORDER BY accuracy DESC))::INT AS place
FROM ({class_rates(LABELED_PREDICTIONS, ["store_id", "model_name"])}) GROUP BY store_id, model_name"""

PAIRED_OUTCOMES = f"""
WITH latest AS (
    SELECT case_id, model_name, prediction = label AS hit FROM {LABELED_PREDICTIONS}
    QUALIFY row_number() OVER (PARTITION BY case_id, model_name ORDER BY scored_at DESC, prediction_id DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
       count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM latest a JOIN latest b ON a.case_id = b.case_id AND a.model_name < b.model_name GROUP BY model_a, model_b"""

_SCORES = """(
SELECT model_name, band, probability[band + 1] AS score, label = band AS is_positive
FROM (SELECT *, unnest([0, 1, 2]) AS band FROM (SELECT DISTINCT * FROM prediction_log))
WHERE label IS NOT NULL AND isfinite(score))"""

ROC_POINTS = f"""
SELECT DISTINCT model_name, band, score AS threshold,
       count(*) FILTER (is_positive) OVER so_far AS n_true_positive,
       count(*) FILTER (NOT is_positive) OVER so_far AS n_false_positive,
       n_true_positive / nullif(count(*) FILTER (is_positive) OVER curve, 0) AS tpr,
       n_false_positive / nullif(count(*) FILTER (NOT is_positive) OVER curve, 0) AS fpr
FROM {_SCORES}
WINDOW curve AS (PARTITION BY model_name, band), so_far AS (PARTITION BY model_name, band ORDER BY score DESC)"""

# Compute AUC from the rank sum of the positives (Mann-Whitney U), using the average rank for tied scores.
ROC_AREAS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, band ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, band, score) - 1) / 2 AS mean_rank
    FROM {_SCORES}),
areas AS (
    SELECT model_name, band, count(*) FILTER (is_positive) AS n_positive, count(*) - n_positive AS n_negative,
           (sum(mean_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked GROUP BY model_name, band)
SELECT *, avg(auc) OVER (PARTITION BY model_name) AS macro_auc FROM areas"""

BEST_F1_THRESHOLDS = f"""
SELECT model_name, band, threshold, n_true_positive + n_false_positive AS n_selected,
       n_true_positive / n_selected AS "precision", tpr AS recall, 2 * n_true_positive / (n_selected + n_positive) AS f1
FROM (SELECT *, max(n_true_positive) OVER (PARTITION BY model_name, band) AS n_positive FROM ({ROC_POINTS}))
WHERE n_positive > 0
QUALIFY row_number() OVER (PARTITION BY model_name, band ORDER BY f1 DESC, threshold DESC) = 1"""
