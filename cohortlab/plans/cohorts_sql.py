"""DuckDB reference queries used to test the cohort jobs."""

from cohortlab.plans.intake_sql import FILE_CTES, PATIENT_CTES

COHORT_CTES = f"""{PATIENT_CTES}, {FILE_CTES},
labelled AS (
    SELECT header_columns.*, cancer_type FROM header_columns JOIN patients USING (patient_barcode)
    WHERE cancer_type IS NOT NULL),
candidates AS (
    SELECT * FROM labelled WHERE sample_type_code = '01'
    QUALIFY row_number() OVER (PARTITION BY patient_barcode ORDER BY file_no, column_no) = 1),
type_ranks AS (
    SELECT cancer_type, count(*) AS n_available,
           row_number() OVER (ORDER BY count(*) DESC, cancer_type) AS type_rank
    FROM candidates GROUP BY cancer_type),
cohort AS (SELECT * FROM candidates JOIN type_ranks USING (cancer_type) WHERE type_rank <= 20)"""

COHORT_SAMPLES = f"""
WITH {COHORT_CTES}
SELECT sample_col, sample_barcode, patient_barcode, sample_type_code, cancer_type, file_no,
       column_no
FROM cohort"""

CAPPED_PRESET_COHORT = f"""
WITH {COHORT_CTES}
SELECT sample_col, patient_barcode, cancer_type, n_available
FROM candidates JOIN type_ranks USING (cancer_type)
WHERE cancer_type IN (SELECT upper(code) FROM cancer_types WHERE list_contains(presets, '20'))
QUALIFY row_number() OVER (PARTITION BY cancer_type ORDER BY md5('42:' || sample_col)) <= 1000"""

PRESET_SIZES = f"""
WITH {COHORT_CTES},
members AS (SELECT DISTINCT unnest(presets) AS preset, upper(code) AS code FROM cancer_types),
options AS (SELECT *, unnest([true, false]) AS primary_only FROM members WHERE preset IS NOT NULL),
sizes AS (
    SELECT preset, primary_only, code, count(DISTINCT patient_barcode) AS n
    FROM options LEFT JOIN labelled
      ON cancer_type = code AND (NOT primary_only OR sample_type_code = '01')
    GROUP BY ALL)
SELECT preset, primary_only, count(*) AS n_listed, count(nullif(n, 0)) AS n_classes,
       sum(n)::BIGINT AS n_samples, min(nullif(n, 0)) AS smallest_class,
       max(nullif(n, 0)) AS largest_class
FROM sizes GROUP BY ALL"""

COLUMN_OUTCOMES = f"""
WITH {COHORT_CTES}
SELECT file_no, column_no, h.sample_col, p.cancer_type,
       CASE WHEN p.patient_barcode IS NULL THEN 'no_clinical_record'
            WHEN p.cancer_type IS NULL THEN 'no_label'
            WHEN h.sample_type_code IS DISTINCT FROM '01' THEN 'not_primary'
            WHEN candidates.sample_col IS NULL THEN 'repeat_patient'
            WHEN cohort.sample_col IS NULL THEN 'rare_type'
            ELSE 'kept' END AS outcome
FROM header_columns h
LEFT JOIN patients p ON p.patient_barcode = h.patient_barcode
LEFT JOIN candidates USING (file_no, column_no)
LEFT JOIN cohort USING (file_no, column_no)"""

CLASS_COUNTS = f"""
WITH {COHORT_CTES}
SELECT cancer_type, count(*) AS n_samples,
       round_even(count(*) * 10000 / (SELECT count(*) FROM cohort), 0) / 100 AS sample_percent,
       coalesce(any_value(full_name), cancer_type) AS full_name
FROM cohort LEFT JOIN cancer_types ON code = cancer_type GROUP BY cancer_type"""
