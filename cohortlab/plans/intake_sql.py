"""DuckDB reference queries used to test the ingestion jobs.

Constants ending in ``_CTES`` hold common table expressions reused by other queries.
"""

from cohortlab.functions.text import WHITE_SPACE

_WHITE_SPACE_SQL = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)


def _trim_sql(text: str) -> str:
    return f"trim({text}, {_WHITE_SPACE_SQL})"


def _unquote_sql(field: str) -> str:
    return f"""CASE WHEN {field} LIKE '"%"' THEN {field}[2:-2] ELSE {field} END"""


def _patient_barcode_sql(barcode: str) -> str:
    return f"upper(left(replace({_trim_sql(barcode)}, '_', '-'), 12))"


def _cancer_type_sql(label: str) -> str:
    return f"nullif(replace(upper({label}), 'OMXA-', ''), '')"


PATIENT_CTES = f"""
register AS (
    SELECT {_patient_barcode_sql("bcr_patient_barcode")} AS patient_barcode,
           {_cancer_type_sql("cancer_type")} AS cancer_type, row_no
    FROM clinical_records),
patients AS (
    SELECT *, count(*) OVER (PARTITION BY patient_barcode) AS n_records
    FROM register WHERE patient_barcode <> ''
    QUALIFY row_number() OVER (PARTITION BY patient_barcode ORDER BY row_no) = 1)"""

FILE_CTES = rf"""
split_lines AS (SELECT *, string_split(line_text, chr(9)) AS fields FROM expression_lines),
header_fields AS (
    SELECT file_no, unnest(fields) AS field, (generate_subscripts(fields, 1) - 1)::INT AS column_no
    FROM split_lines WHERE line_no = 0),
header_names AS (
    SELECT file_no, column_no, {_unquote_sql("field")} AS sample_col,
           replace({_trim_sql("sample_col")}, '_', '-') AS tidy
    FROM header_fields WHERE column_no > 0),
header_columns AS (
    SELECT file_no, column_no, sample_col, upper(left(tidy, 12)) AS patient_barcode,
           upper(left(tidy, 15)) AS sample_barcode,
           CASE WHEN length(split_part(tidy, '-', 4)) >= 2 THEN left(split_part(tidy, '-', 4), 2)
                WHEN length(tidy) >= 15 THEN tidy[14:15] END AS sample_type_code
    FROM header_names),
widths AS (SELECT file_no, count(*) AS n_columns FROM header_columns GROUP BY file_no),
data_lines AS (
    SELECT file_no, line_no, fields, n_columns,
           regexp_replace(split_part({_trim_sql(_unquote_sql("fields[1]"))}, '|', 1), '\.[0-9]+$', '')
               AS gene
    FROM split_lines JOIN widths USING (file_no) WHERE line_no > 0),
named_lines AS (SELECT * FROM data_lines WHERE gene NOT IN ('', '?')),
genes AS (
    SELECT gene, row_number() OVER (ORDER BY min([file_no, line_no]))::INT AS gene_order,
           count(*) AS n_lines, count(DISTINCT file_no) AS n_files
    FROM named_lines GROUP BY gene),
line_fields AS (
    SELECT file_no, gene, n_columns, unnest(fields) AS field,
           generate_subscripts(fields, 1) - 1 AS column_no
    FROM named_lines),
readings AS (
    SELECT file_no, column_no, gene, lower({_trim_sql("field")}) AS entry,
           CASE WHEN regexp_full_match(entry, '[-+]?((\d+\.?\d*|\.\d+)(e[-+]?\d+)?|inf(inity)?)')
                THEN try_cast(entry AS FLOAT) END AS reading
    FROM line_fields WHERE column_no BETWEEN 1 AND n_columns),
mean_readings AS (
    SELECT file_no, column_no, gene,
           (sum(reading::DOUBLE) / count(reading))::FLOAT AS mean_reading,
           if(isnan(mean_reading), NULL, mean_reading) AS expr_value
    FROM readings WHERE reading IS NOT NULL GROUP BY file_no, column_no, gene)"""

REQUEST_CTES = f"""{FILE_CTES},
first_columns AS (
    SELECT * FROM header_columns
    QUALIFY row_number() OVER (PARTITION BY sample_col ORDER BY file_no, column_no) = 1),
requested AS (
    SELECT DISTINCT request_id, sample_col, file_no, column_no
    FROM sample_requests LEFT JOIN first_columns USING (sample_col)),
verdicts AS (
    SELECT request_id, count(sample_col) AS n_requested,
           count(sample_col) - count(file_no) AS n_absent,
           min(sample_col) FILTER (file_no IS NULL) AS first_absent, n_absent = 0 AS accepted
    FROM requested GROUP BY request_id)"""

PATIENT_LABELS = (
    f"WITH {PATIENT_CTES} SELECT patient_barcode, cancer_type, row_no FROM patients"
)

HEADER_COLUMNS = f"WITH {FILE_CTES} SELECT * FROM header_columns"

GENE_CATALOG = f"WITH {FILE_CTES} SELECT * FROM genes"

FILE_VALIDATION_SUMMARY = f"""
WITH {FILE_CTES},
files AS (
    SELECT file_no, first(centre ORDER BY line_no) AS centre, bool_or(line_no = 0) AS has_header,
           count(*) FILTER (line_no > 0) AS n_lines
    FROM expression_lines GROUP BY file_no),
faults AS (
    SELECT file_no, n_columns,
           (SELECT count(*) FROM data_lines l
            WHERE l.file_no = w.file_no AND gene IN ('', '?')) AS n_unnamed,
           (SELECT count(*) FROM named_lines l
            WHERE l.file_no = w.file_no AND len(fields) < l.n_columns + 1) AS n_short,
           (SELECT count(*) FROM named_lines l
            WHERE l.file_no = w.file_no AND len(fields) > l.n_columns + 1) AS n_long,
           (SELECT count(*) FROM readings r WHERE r.file_no = w.file_no
            AND reading IS NULL AND entry NOT IN ('', 'na', 'nan')) AS n_bad_cells
    FROM widths w)
SELECT file_no, centre,
       CASE WHEN n_columns > 0 THEN 'ok' WHEN has_header THEN 'not_a_matrix' ELSE 'no_header' END
           AS status,
       n_lines, n_columns, n_unnamed, n_short, n_long, n_bad_cells
FROM files LEFT JOIN faults USING (file_no)"""

HARMONIZED_SHEETS = f"""
WITH sheet_cells AS (
    SELECT sheet_no, sheet_row, unnest(cells) AS cell, generate_subscripts(cells, 1) - 1 AS place
    FROM clinical_sheets),
leading_cells AS (
    SELECT * FROM sheet_cells WHERE sheet_row > 0 AND cell IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet_no, place ORDER BY sheet_row) <= 20),
probed AS (
    SELECT sheet_no, min(place) AS probed FROM leading_cells WHERE starts_with(cell, 'OMXA-')
    GROUP BY sheet_no),
names AS (
    SELECT sheet_no, list_transform(cells, lambda cell: {_trim_sql("cell")}) AS names
    FROM clinical_sheets WHERE sheet_row = 0),
layouts AS (
    SELECT sheet_no,
           (coalesce(list_position(names, 'bcr_patient_barcode'), list_position(names, 'patient'),
                     list_position(names, 'submitter_id'),
                     list_position(names, 'case_submitter_id'), probed + 1) - 1)::INT
               AS patient_column,
           (coalesce(list_position(names, 'type'), list_position(names, 'cancer_type'),
                     list_position(names, 'project_id'), list_position(names, 'cohort'),
                     list_position(names, 'study')) - 1)::INT AS type_column
    FROM names LEFT JOIN probed USING (sheet_no)),
entries AS (
    SELECT sheet_no, {_patient_barcode_sql("cells[patient_column + 1]")} AS patient_barcode,
           {_cancer_type_sql("cells[type_column + 1]")} AS cancer_type, sheet_row, patient_column, type_column
    FROM clinical_sheets JOIN layouts USING (sheet_no)
    WHERE sheet_row > 0 AND type_column IS NOT NULL)
SELECT * FROM entries WHERE patient_barcode <> ''
QUALIFY row_number() OVER (PARTITION BY sheet_no, patient_barcode ORDER BY sheet_row) = 1"""

REQUEST_VALIDATION_RESULTS = f"WITH {REQUEST_CTES} SELECT * FROM verdicts"

REQUESTED_CELLS = f"""
WITH {REQUEST_CTES},
wanted AS (
    SELECT requested.*, unnest((SELECT list(gene) FROM genes)) AS gene
    FROM requested JOIN verdicts USING (request_id) WHERE accepted AND sample_col IS NOT NULL)
SELECT request_id, sample_col, gene, expr_value
FROM wanted LEFT JOIN mean_readings USING (file_no, column_no, gene)"""
