"""DuckDB reference SQL for the queries in ``balancing``."""

from patronlens.plans.shared_sql import LABELED_ROWS, balanced, draw, held_out

CLASS_BALANCE = """
WITH sizes AS (SELECT label::INT AS label, count(income) AS n_rows
               FROM range(3) classes (label) LEFT JOIN classification_rows ON income = label GROUP BY label)
SELECT label, n_rows, n_rows / nullif(sum(n_rows) OVER (), 0) AS share, min(n_rows) OVER () AS minority_size,
       n_rows - minority_size AS n_surplus,
       ((SELECT count(*) FROM classification_rows) - sum(n_rows) OVER ())::BIGINT AS n_unlabeled
FROM sizes"""

BALANCED_ROWS = balanced(LABELED_ROWS, "row_id")

PILOT_ROWS = f"FROM {LABELED_ROWS} QUALIFY row_number() OVER (PARTITION BY income ORDER BY row_id) <= 80"

SAMPLED_ROWS = f"""
SELECT row_id, income, row_number() OVER (PARTITION BY income ORDER BY lot, row_id) AS draw_rank
FROM ({balanced(f"(SELECT *, {draw('row_id', 'balance')} AS lot FROM {LABELED_ROWS})", "lot, row_id")})"""

SUBSETS_AND_FOLDS = f"""
SELECT id, CASE WHEN {held_out("id")} THEN 'test' ELSE 'train' END AS subset,
       CASE WHEN subset = 'train' THEN {draw("id", "fold")} % 5 END::INT AS fold
FROM campaign_customers"""
