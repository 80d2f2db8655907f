"""The marker jobs restated in DuckDB SQL, for tests to compare with."""

MARKER_CTES = """
elements AS (
    SELECT run_id, model_name, row_idx, unnest(weights) AS w,
           generate_subscripts(weights, 1) AS place
    FROM model_weights),
named AS (
    SELECT elements.*, class_names, len(class_names) AS k, feature_names[place] AS gene
    FROM elements JOIN model_runs USING (run_id) WHERE isfinite(w) AND gene IS NOT NULL),
directed AS (
    SELECT *, row_idx::INT AS class_idx, w AS score FROM named
    WHERE k <> 2 AND row_idx BETWEEN 0 AND k - 1
    UNION ALL SELECT *, 1, w FROM named WHERE k = 2 AND row_idx = 0
    UNION ALL SELECT *, 0, -w FROM named WHERE k = 2 AND row_idx = 0),
per_class AS (
    SELECT run_id, class_idx,
           row_number() OVER (PARTITION BY run_id, class_idx ORDER BY score DESC, place)::INT
               AS rank,
           class_names[class_idx + 1] AS class_name, gene, w AS coef,
           score AS class_direction_score, abs(w) AS abs_coef
    FROM directed WHERE model_name = 'LogReg_L2' QUALIFY rank <= 15),
nonzero AS (
    SELECT run_id,
           row_number() OVER (PARTITION BY run_id ORDER BY max(abs(w)) DESC, place)::INT AS rank,
           gene, max(abs(w)) AS max_abs_coef
    FROM named WHERE model_name = 'LogReg_L1' GROUP BY run_id, place, gene
    HAVING max_abs_coef > 1e-8),
forest AS (
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY w DESC, place)::INT AS rank,
           gene, w AS importance
    FROM named WHERE model_name = 'RandomForest' AND row_idx = 0 QUALIFY rank <= 30)"""

GENES_PER_CLASS = f"WITH {MARKER_CTES} SELECT * FROM per_class"

NONZERO_GENES = f"WITH {MARKER_CTES} SELECT * FROM nonzero"

FOREST_GENES = f"WITH {MARKER_CTES} SELECT * FROM forest"

METHOD_OVERLAP = f"""
WITH {MARKER_CTES},
listed AS (
    SELECT run_id, gene, 'l2' AS method FROM per_class
    UNION SELECT run_id, gene, 'l1' FROM nonzero WHERE rank <= 100
    UNION SELECT run_id, gene, 'forest' FROM forest)
SELECT run_id, gene, bool_or(method = 'l2') AS in_l2, bool_or(method = 'l1') AS in_l1,
       bool_or(method = 'forest') AS in_forest, count(*)::INT AS n_tables
FROM listed GROUP BY run_id, gene"""

MARKER_RECURRENCE = f"""
WITH {MARKER_CTES},
class_runs AS (
    SELECT class_name, count(DISTINCT run_id) AS n_class_runs FROM per_class GROUP BY class_name)
SELECT class_name, gene, count(DISTINCT run_id) AS n_runs, min(rank) AS best_rank, n_class_runs,
       n_runs / n_class_runs AS recurrence
FROM per_class JOIN class_runs USING (class_name) GROUP BY class_name, gene, n_class_runs"""
