"""DuckDB reference query used to test the majority-class baseline."""

from cohortlab.plans.samples_sql import PANEL_SPLIT_CTES

MAJORITY_PREDICTIONS = f"""
WITH {PANEL_SPLIT_CTES},
majority AS (
    SELECT cancer_type FROM train GROUP BY cancer_type ORDER BY count(*) DESC, cancer_type LIMIT 1)
SELECT sample_col, cancer_type, (SELECT * FROM majority) AS predicted_type,
       (cancer_type = (SELECT * FROM majority))::DOUBLE AS true_probability
FROM split WHERE subset = 'test'"""
