"""DuckDB reference query used to test preprocessing of the exploration matrix."""

from cohortlab.plans.datasets_sql import MATRIX_CTES
from cohortlab.plans.panel_sql import build_preparation_ctes

EXPLORATION_GENES = f"""
WITH {MATRIX_CTES}, {build_preparation_ctes("cohort", kept="true")}
SELECT gene, rank, n_filled, median, variance, mean, scale, max(scaled_value) AS max_scaled
FROM parameters JOIN scaled USING (gene) WHERE rank <= 2000 GROUP BY ALL"""
