"""DuckDB reference query for feature preprocessing, used to verify results in tests."""

from cohortlab.plans.datasets_sql import MATRIX_CTES
from cohortlab.plans.panel_sql import build_preparation_ctes
from cohortlab.plans.samples_sql import build_split_ctes

FEATURE_GENES = f"""
WITH {MATRIX_CTES}, {build_split_ctes("cohort")}, {build_preparation_ctes("train")}
SELECT gene, rank, median, variance, mean, scale, avg(abs(scaled_value)) AS test_mean_abs
FROM parameters JOIN scaled USING (gene) JOIN split USING (sample_col)
WHERE rank <= 2000 AND subset = 'test' GROUP BY ALL"""
