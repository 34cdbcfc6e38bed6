"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL favors simplicity over scalability and shares no logic with the
Spark code that it validates.
"""

from collections.abc import Sequence

from patronlens.schema import CLASSIFICATION_FEATURES, MEASURES, NUMERIC_ATTRIBUTES

FINITE_OR_NULL = "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END"


def format_each(template: str, values: Sequence, separator: str = ", ") -> str:
    """Substitute each value for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


def unpivot(columns: Sequence[str], template: str = "{0}") -> str:
    """Build SELECT expressions that unpivot columns into rows of ``column_name`` and ``value``."""
    return f"unnest([{format_each('{0!r}', columns)}]) AS column_name, unnest([{format_each(template, columns)}]) AS value"


def draw(key: str, salt: str) -> str:
    """Build an expression that hashes a salted key to a deterministic pseudorandom integer in [0, 2^32)."""
    return f"('0x' || substr(md5('{salt}:1234:' || {key}), 1, 8))::BIGINT"


def held_out(key: str) -> str:
    """Build a predicate that is true for rows in the test set."""
    return f"({draw(key, 'split')} >= 0.7 * 4294967296)"


def non_negative(columns: Sequence[str]) -> str:
    """Build a predicate that is true when none of the columns is null or negative."""
    return f"({format_each('{0} >= 0', columns, ' AND ')})"


def tertile_band(value_expr: str, column: str, table: str) -> str:
    """Build an expression that counts a column's distinct tertile cut points below a value; null for a null value."""
    return f"""CASE WHEN {value_expr} IS NOT NULL THEN (
        SELECT count(DISTINCT cut)::INT FROM (
            SELECT sorted[1 + thirds // 3] AS below,
                   below + (sorted[1 + (thirds + 2) // 3] - below) * (thirds % 3) / 3 AS cut
            FROM (SELECT sorted, unnest([len(sorted) - 1, 2 * len(sorted) - 2]) AS thirds
                  FROM (SELECT list_sort(list(known.{column}::DOUBLE)) AS sorted
                        FROM {table} known WHERE isfinite(known.{column}::DOUBLE))))
        WHERE cut < {value_expr}) END"""


def balanced(table: str, key: str) -> str:
    """Build a query that downsamples each income class to the size of the smallest, keeping the lowest keys."""
    return f"""SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY income ORDER BY {key})
        <= (SELECT min(n) FROM (SELECT count(*) AS n FROM {table} GROUP BY income))"""


def quartiles(table: str) -> str:
    """Build a query for the ``column_name``, ``q1`` and ``q3`` of each numeric attribute."""
    return f"""SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM (SELECT {unpivot(NUMERIC_ATTRIBUTES, FINITE_OR_NULL)} FROM {table}) GROUP BY column_name"""


def nearest_persona(table: str, key: str) -> str:
    """Build a query that assigns each row with no null measures to its nearest persona.

    Adds ``persona_id``, ``persona_name`` and ``squared_distance``.
    """
    squared_distance = format_each(
        "(r.{0}::HUGEINT - p.{0}) * (r.{0}::HUGEINT - p.{0})", MEASURES, " + "
    )
    return f"""FROM (SELECT r.*, p.persona_id, p.persona_name, {squared_distance} AS squared_distance
                     FROM {table} r JOIN personas p ON {format_each("r.{0} IS NOT NULL", MEASURES, " AND ")}) d
        QUALIFY row_number() OVER (PARTITION BY d.{key} ORDER BY d.squared_distance, d.persona_id) = 1"""


LABELED_ROWS = "(SELECT * FROM classification_rows WHERE income IN (0, 1, 2))"
NON_NEGATIVE_ROWS = (
    f"(SELECT * FROM {LABELED_ROWS} WHERE {non_negative(CLASSIFICATION_FEATURES)})"
)
DISTINCT_UPDATES = "(SELECT DISTINCT * FROM customer_updates)"
LABELED_PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log WHERE label IS NOT NULL AND prediction IS NOT NULL)"

MEASURE_LIST = f"[{format_each('{0}', MEASURES)}]::DOUBLE[]"
FEATURE_LIST = f"[{format_each('{0}', CLASSIFICATION_FEATURES)}]::DOUBLE[]"

# Requires a ``value`` column and its quartiles ``q1`` and ``q3`` in scope.
OUTLIER_SEVERITY = """CASE WHEN q1 = q3 THEN NULL
    WHEN value NOT BETWEEN q1 - 6 * (q3 - q1) AND q3 + 6 * (q3 - q1) THEN 'extreme'
    WHEN value NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1) THEN 'outlier' END"""


def bayes_predictions(training_sql: str, scoring_sql: str) -> str:
    """Build a query that fits Naive Bayes on the training rows and predicts the scoring rows.

    ``training_sql`` selects (model, smoothing, label, feature list) and ``scoring_sql`` selects
    (model, key, label, feature list). The output columns are ``model``, ``key``, ``label``,
    ``prediction`` and ``probability``.
    """
    return f"""WITH training (model, smoothing, label, x) AS ({training_sql}),
        scoring (model, key, label, x) AS ({scoring_sql}),
        sizes AS (SELECT model, label, count(*) + any_value(smoothing)::DOUBLE AS n FROM training GROUP BY ALL),
        sums AS (SELECT model, label, slot, sum(value) + any_value(smoothing)::DOUBLE AS total
                 FROM (SELECT *, unnest(x) AS value, generate_subscripts(x, 1) AS slot FROM training) GROUP BY ALL),
        priors AS (SELECT model, label, ln(n / sum(n) OVER (PARTITION BY model)) AS prior FROM sizes),
        weights AS (SELECT model, label, list(weight ORDER BY slot) AS w
                    FROM (SELECT *, ln(total / sum(total) OVER (PARTITION BY model, label)) AS weight FROM sums)
                    GROUP BY ALL),
        scores AS (SELECT model, key, s.label, c.label AS class, prior + list_dot_product(x, w) AS score
                   FROM scoring s JOIN (FROM priors JOIN weights USING (model, label)) c USING (model))
        SELECT model, key, label, first(class ORDER BY score DESC, class) AS prediction,
               1 / sum(exp(score - best)) AS probability
        FROM (SELECT *, max(score) OVER (PARTITION BY model, key) AS best FROM scores) GROUP BY ALL"""


def class_rates(predictions_table: str, group_cols: Sequence[str]) -> str:
    """Build a query for counts and one-vs-rest metrics per group and true class, from ``label`` and ``prediction``."""
    group_by_sql = format_each("{0}", group_cols)
    return f"""SELECT {group_by_sql}, c.label,
               count(*) FILTER (s.label = c.label) AS support,
               count(*) FILTER (s.prediction = c.label) AS n_predicted,
               count(*) FILTER (s.label = c.label AND s.prediction = c.label) AS n_correct,
               {format_each("count(*) FILTER (s.label = c.label AND s.prediction = {0}) AS predicted_{0}", range(3))},
               coalesce(n_correct / nullif(n_predicted, 0), 0) AS "precision",
               n_correct / support AS recall,
               2 * n_correct / (n_predicted + support) AS f1,
               (n_predicted - n_correct) / nullif(count(*) - support, 0) AS fpr
        FROM (SELECT DISTINCT {group_by_sql}, label FROM {predictions_table}) c JOIN {predictions_table} s USING ({group_by_sql})
        GROUP BY {group_by_sql}, c.label"""
