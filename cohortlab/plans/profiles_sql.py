"""DuckDB reference queries for the profiling jobs, used to verify results in tests."""

from cohortlab.plans.datasets_sql import MATRIX_CTES

PROFILE_ITEMS = f"""
WITH {MATRIX_CTES},
per_gene AS (SELECT count(*) - count(expr_value) AS gaps, count(*) AS n FROM cells GROUP BY gene)
SELECT 'n_samples' AS item, count(*)::DOUBLE AS value FROM cohort
UNION ALL SELECT 'n_genes', count(*) FROM genes
UNION ALL SELECT 'n_classes', count(DISTINCT cancer_type) FROM cohort
UNION ALL SELECT 'n_values', sum(n) FROM per_gene
UNION ALL SELECT 'missing_values', sum(gaps) FROM per_gene
UNION ALL SELECT 'missing_fraction', sum(gaps) / sum(n) FROM per_gene
UNION ALL SELECT 'genes_with_any_missing', count(*) FROM per_gene WHERE gaps > 0
UNION ALL SELECT 'genes_with_>20pct_missing', count(*) FROM per_gene WHERE 5 * gaps > n
UNION ALL SELECT 'samples_with_any_missing', count(*) FROM per_sample WHERE n_missing > 0
UNION ALL SELECT 'max_gene_missing_fraction', max(gaps / n) FROM per_gene
UNION ALL SELECT 'max_sample_missing_fraction', max(n_missing / n_genes) FROM per_sample"""

GENE_MISSINGNESS = f"""
WITH {MATRIX_CTES},
worst AS (
    SELECT gene, cancer_type AS worst_type,
           (count(*) - count(expr_value)) / count(*) AS worst_fraction
    FROM cells GROUP BY gene, cancer_type HAVING worst_fraction > 0
    QUALIFY row_number() OVER (PARTITION BY gene ORDER BY worst_fraction DESC, cancer_type) = 1)
SELECT gene, count(*) - count(expr_value) AS n_missing,
       count(expr_value) - count(finite_value) AS n_infinite,
       n_missing / count(*) AS missing_fraction, worst_type, worst_fraction,
       5 * (n_missing + n_infinite) <= count(*) AS passes_filter
FROM cells LEFT JOIN worst USING (gene) GROUP BY gene, worst_type, worst_fraction"""

VALUE_HISTOGRAM = f"""
WITH {MATRIX_CTES},
tallies AS (
    SELECT finite_value AS v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY finite_value),
span AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM tallies HAVING count(*) > 0),
numbered AS (SELECT *, unnest(range(80))::INT AS bin FROM span),
bins AS (
    SELECT bin, lo + bin * (hi - lo) / 80 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 80 AS upper_edge
    FROM numbered)
SELECT bin, lower_edge, upper_edge, coalesce(sum(n), 0)::BIGINT AS n_values
FROM bins LEFT JOIN tallies ON v >= lower_edge AND v < if(bin = 79, 'inf'::DOUBLE, upper_edge)
GROUP BY ALL"""

VARIANCE_RANKING = f"""
WITH {MATRIX_CTES},
spread AS (
    SELECT gene, gene_order, count(finite_value) AS n_present,
           var_samp(finite_value) * (min(finite_value) < max(finite_value))::INT AS variance
    FROM cells GROUP BY ALL)
SELECT gene,
       row_number() OVER (ORDER BY printf('%.11e', variance)::DOUBLE DESC NULLS LAST,
                          gene_order)::INT AS rank,
       n_present, variance
FROM spread QUALIFY rank <= 2000"""
