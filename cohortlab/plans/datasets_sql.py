"""DuckDB reference queries used to test the matrix-building jobs."""

from cohortlab.plans.cohorts_sql import COHORT_CTES

MATRIX_CTES = f"""{COHORT_CTES},
grid AS (SELECT *, unnest((SELECT list(gene) FROM genes)) AS gene FROM cohort),
cells AS (
    SELECT sample_col, cancer_type, gene, gene_order, expr_value,
           CASE WHEN isfinite(expr_value) THEN expr_value::DOUBLE END AS finite_value
    FROM grid JOIN genes USING (gene) LEFT JOIN mean_readings USING (file_no, column_no, gene)),
per_sample AS (
    SELECT sample_col, cancer_type, count(*) AS n_genes,
           count(*) - count(expr_value) AS n_missing,
           count(expr_value) - count(finite_value) AS n_infinite,
           coalesce(sum(finite_value), 0) AS finite_sum,
           arg_max(gene, [finite_value, -gene_order]) FILTER (finite_value IS NOT NULL) AS top_gene
    FROM cells GROUP BY ALL)"""

SAMPLE_SUMMARIES = f"WITH {MATRIX_CTES} SELECT * FROM per_sample"

RESTART_ATTEMPTS = f"""
WITH {MATRIX_CTES},
attempts(attempt, from_cache, n_types) AS (VALUES (2, false, 20), (3, true, 20), (4, false, 10))
SELECT attempt, from_cache, count(DISTINCT cancer_type) AS n_classes, count(*) AS n_samples,
       max(n_genes) AS n_genes, sum(n_missing)::BIGINT AS n_missing, sum(finite_sum) AS finite_sum
FROM per_sample JOIN type_ranks USING (cancer_type) JOIN attempts ON type_rank <= n_types
GROUP BY ALL"""

COHORT_CHANGES = f"""
WITH {MATRIX_CTES},
first_candidates AS (
    SELECT * FROM labelled WHERE sample_type_code = '01' AND file_no % 2 = 0
    QUALIFY row_number() OVER (PARTITION BY patient_barcode ORDER BY file_no, column_no) = 1),
earlier AS (
    SELECT file_no, column_no, sample_col, cancer_type, true AS was_in FROM first_candidates
    WHERE cancer_type IN (SELECT cancer_type FROM first_candidates GROUP BY cancer_type
                          ORDER BY count(*) DESC, cancer_type LIMIT 20)),
later AS (
    SELECT file_no, column_no, per_sample.*, true AS is_in
    FROM cohort JOIN per_sample USING (sample_col))
SELECT file_no, column_no, sample_col, cancer_type,
       CASE WHEN was_in AND is_in THEN 'kept' WHEN is_in THEN 'added' ELSE 'removed' END AS outcome,
       n_missing, finite_sum
FROM earlier FULL JOIN later USING (file_no, column_no, sample_col, cancer_type)"""
