"""DuckDB reference queries for the panel jobs, used to verify results in tests."""

from cohortlab.plans.samples_sql import PANEL_SPLIT_CTES


def build_preparation_ctes(samples: str, kept: str = "variance > 0") -> str:
    """Build CTEs that fit ``parameters`` on the given samples' ``cells`` and define ``scaled``."""
    return f"""
fit_cells AS (SELECT * FROM cells SEMI JOIN {samples} USING (sample_col)),
medians AS (
    SELECT gene, median(finite_value) AS median,
           (count(*) - count(finite_value)) / count(*) AS missing_fraction,
           5 * count(finite_value) >= 4 * count(*) AS complete_enough
    FROM fit_cells GROUP BY gene),
filled AS (
    SELECT *, coalesce(finite_value, median) AS x FROM fit_cells JOIN medians USING (gene)
    WHERE complete_enough),
moments AS (
    SELECT gene, gene_order, median, count(*) - count(finite_value) AS n_filled,
           if(min(x) = max(x), 0, var_samp(x)) AS variance, avg(x) AS mean,
           if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM filled GROUP BY ALL),
parameters AS (
    SELECT *, row_number() OVER (ORDER BY printf('%.11e', variance)::DOUBLE DESC, gene_order)::INT
               AS rank
    FROM moments WHERE {kept}),
scaled AS (
    SELECT sample_col, gene, finite_value IS NULL AS filled,
           coalesce(finite_value, median) AS filled_value,
           (filled_value - mean) / scale AS scaled_value
    FROM cells JOIN parameters USING (gene))"""


PANEL_CTES = """
grid AS (
    SELECT *, unnest((SELECT list(gene_pos) FROM panel_genes)) AS gene_pos FROM panel_profiles),
cells AS (
    SELECT sample_col, cancer_type, assayed_at, gene, gene_pos AS gene_order,
           expr_values[greatest(gene_pos + 1, 0)] AS element,
           if(isnan(element), NULL, element) AS expr_value,
           CASE WHEN isfinite(expr_value) THEN expr_value::DOUBLE END AS finite_value
    FROM grid JOIN panel_genes USING (gene_pos)),
per_sample AS (
    SELECT sample_col, cancer_type, assayed_at, count(*) - count(expr_value) AS n_missing,
           count(expr_value) - count(finite_value) AS n_infinite,
           n_missing / count(*) AS missing_fraction
    FROM cells GROUP BY sample_col, cancer_type, assayed_at)"""

SAMPLE_MISSINGNESS = f"WITH {PANEL_CTES} SELECT * EXCLUDE (assayed_at) FROM per_sample"

CLEAN_CELLS = f"""
WITH {PANEL_CTES}, {build_preparation_ctes("panel_profiles")}
SELECT sample_col, gene, filled_value AS expr_value, filled FROM scaled"""

GENE_PARAMETERS = f"""
WITH {PANEL_CTES}, {PANEL_SPLIT_CTES}, {build_preparation_ctes("train")}
SELECT gene,
       CASE WHEN NOT complete_enough THEN 'too_missing' WHEN rank IS NULL THEN 'constant'
            ELSE 'usable' END AS status,
       missing_fraction, parameters.median, variance, mean, scale, rank
FROM medians LEFT JOIN parameters USING (gene)"""

SCALED_CELLS = f"""
WITH {PANEL_CTES}, {PANEL_SPLIT_CTES}, {build_preparation_ctes("train")}
SELECT sample_col, gene, coalesce(subset, 'unused') AS subset, scaled_value
FROM scaled LEFT JOIN split USING (sample_col)"""
