"""The bars of the archive's charts restated in DuckDB SQL, for tests to compare with."""

from cohortlab.plans.archive_markers_sql import FOREST_GENES, GENES_PER_CLASS
from cohortlab.plans.archive_scores_sql import COUNT_CTES, TOP_MISCLASSIFICATIONS

CHART_DATA = f"""
WITH {COUNT_CTES},
best AS (
    SELECT run_id, arg_min(model_name, rank) AS model_name FROM metrics
    WHERE model_name <> 'MLP' GROUP BY run_id),
worst AS ({TOP_MISCLASSIFICATIONS}),
bars(run_id, chart, chart_no, subject, label, value) AS (
    SELECT run_id, 'macro_f1', 0, NULL, model_name, macro_f1 FROM metrics
    UNION ALL SELECT run_id, 'classical_macro_f1', 0, NULL, model_name, macro_f1
    FROM metrics WHERE model_name <> 'MLP'
    UNION ALL SELECT run_id, 'class_recall', 0, model_name, class_name, r
    FROM classes JOIN best USING (run_id, model_name)
    UNION ALL SELECT run_id, 'confusions', 0, model_name, pair_label, error_rate
    FROM worst JOIN best USING (run_id, model_name)
    UNION ALL SELECT run_id, 'mlp_confusions', 0, model_name, pair_label, error_rate
    FROM worst WHERE model_name = 'MLP' AND rank <= 12
    UNION ALL SELECT run_id, 'class_genes', class_idx, class_name, gene, class_direction_score
    FROM ({GENES_PER_CLASS})
    UNION ALL SELECT run_id, 'forest_genes', 0, NULL, gene, importance
    FROM ({FOREST_GENES}) WHERE rank <= 15)
SELECT run_id, chart, chart_no, row_number() OVER ascending::INT AS "position",
       subject, label, value
FROM bars
WINDOW ascending AS (
    PARTITION BY run_id, chart, chart_no ORDER BY round(value, 12), label NULLS FIRST)"""
