"""DuckDB reference queries for the streaming jobs, used to verify their final tables in tests."""

from cohortlab.plans.archive_scores_sql import COUNT_CTES
from cohortlab.plans.intake_sql import FILE_CTES, PATIENT_CTES
from cohortlab.plans.panel_sql import PANEL_CTES

READINGS_PER_COLUMN = f"""
WITH {FILE_CTES},
stored AS (SELECT * FROM readings WHERE reading IS NOT NULL)
SELECT file_no, column_no, sample_col, count(reading) AS n_readings,
       count(DISTINCT gene) AS n_genes,
       coalesce(sum(reading::DOUBLE) FILTER (isfinite(reading)), 0) AS finite_sum
FROM header_columns LEFT JOIN stored USING (file_no, column_no) GROUP BY ALL"""

LABELS_WITH_RECORD_COUNTS = f"WITH {PATIENT_CTES} SELECT * FROM patients"

GENE_STATISTICS = f"""
WITH {PANEL_CTES}
SELECT gene, count(finite_value) AS n_present, count(*) - n_present AS n_missing,
       avg(finite_value) AS mean,
       var_samp(finite_value) * (min(finite_value) < max(finite_value))::INT AS variance,
       coalesce(5 * n_missing <= count(*) AND variance > 0, false) AS passes_filter
FROM cells GROUP BY gene"""

DAILY_PROFILE = f"""
WITH {PANEL_CTES}
SELECT assayed_at::DATE AS assay_day, count(*) AS n_samples,
       count(DISTINCT cancer_type) AS n_classes, sum(n_missing)::BIGINT AS missing_values,
       avg(missing_fraction) AS missing_fraction,
       max(missing_fraction) AS max_sample_missing_fraction
FROM per_sample GROUP BY assay_day"""

NONZERO_CONFUSION_CELLS = f"""
WITH {COUNT_CTES}
SELECT run_id, model_name, y_true, y_pred, n_samples, rate, max(scored_at)::DATE AS last_day
FROM confusion JOIN counted USING (run_id, model_name, y_true, y_pred) GROUP BY ALL"""
