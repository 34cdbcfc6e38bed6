"""DuckDB reference SQL for the ``segmentation`` queries that have exact expected results."""

from patronlens.plans.shared_sql import format_each, unpivot
from patronlens.schema import CATEGORICAL_COLUMNS, MEASURES

_SQUARED_NORM = format_each("{0}::HUGEINT * {0}", MEASURES, " + ")


def row_silhouettes(members_sql: str) -> str:
    """Build a query for each clustering row's ``neighbor`` and ``silhouette``.

    ``members_sql`` selects the rows, with the grouping in ``column_name`` and the row's group in ``value``.
    Sums of squared distances are expanded as |x|^2 - 2xy + |y|^2, using integer arithmetic to avoid rounding.
    """
    return f"""
    WITH members AS (SELECT *, {_SQUARED_NORM} AS norm FROM ({members_sql})),
    totals AS (SELECT column_name, value AS other, count(*) AS size, sum(norm) AS norms,
                      {format_each("sum({0}) AS sum_{0}", MEASURES)}
               FROM members GROUP BY column_name, value),
    distances AS (SELECT column_name, row_id, value, other, size,
                         size * norm + norms - 2 * ({format_each("{0} * sum_{0}", MEASURES, " + ")}) AS total
                  FROM members JOIN totals USING (column_name))
    SELECT column_name, row_id, value, first(other ORDER BY total / size, other) FILTER (other <> value) AS neighbor,
           max(total / nullif(size - 1, 0)) FILTER (other = value) AS a, min(total / size) FILTER (other <> value) AS b,
           CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS silhouette
    FROM distances GROUP BY column_name, row_id, value"""


_GROUPINGS = f"SELECT *, {unpivot(['income', 'year_birth', *CATEGORICAL_COLUMNS])} FROM clustering_rows"

SILHOUETTE_BY_GROUPING = f"""
SELECT column_name AS grouped_by, count(DISTINCT value) AS n_groups, count(*) AS n_rows, favg(silhouette) AS silhouette
FROM ({row_silhouettes(_GROUPINGS)}) GROUP BY column_name"""
