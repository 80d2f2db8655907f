"""DuckDB reference queries for the split and sampling jobs, used to verify results in tests."""

from cohortlab.plans.intake_sql import PATIENT_CTES


def build_holdout_ctes(
    source: str, name: str, percent: int, holdout_label: str, train_label: str
) -> str:
    """Build CTEs that define ``name``: the rows of ``source`` with a stratified ``subset``."""
    return f"""
{name}_sizes AS (
    SELECT cancer_type, count(*) AS m, sum(count(*)) OVER () AS n,
           ({percent} * n + 99) // 100 AS t
    FROM {source} GROUP BY cancer_type),
{name}_places AS (
    SELECT cancer_type,
           m * t // n + (row_number() OVER (ORDER BY m * t % n DESC, cancer_type)
                         <= t - sum(m * t // n) OVER ())::INT AS places
    FROM {name}_sizes),
{name} AS (
    SELECT sample_col, cancer_type,
           if(row_number() OVER (PARTITION BY cancer_type ORDER BY md5('42:' || sample_col))
              <= places, '{holdout_label}', '{train_label}') AS subset
    FROM {source} JOIN {name}_places USING (cancer_type))"""


def build_split_ctes(samples: str) -> str:
    """Build the ``split`` and ``train`` CTEs for a table of labelled samples."""
    return f"""
splittable AS (
    SELECT sample_col, cancer_type FROM {samples} WHERE cancer_type IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY cancer_type) >= 2),
{build_holdout_ctes("splittable", "split", 20, "test", "train")},
train AS (SELECT sample_col, cancer_type FROM split WHERE subset = 'train')"""


PANEL_SPLIT_CTES = build_split_ctes("panel_profiles")

SAMPLING_CTES = f"""{PATIENT_CTES},
drawn AS (
    SELECT patient_barcode, cancer_type, md5('42:' || patient_barcode) AS lot,
           row_number() OVER (PARTITION BY cancer_type ORDER BY lot)::INT AS draw_rank,
           count(*) OVER (PARTITION BY cancer_type) AS class_size
    FROM patients WHERE cancer_type IS NOT NULL)"""

TRAIN_TEST_SPLIT = f"WITH {PANEL_SPLIT_CTES} SELECT * FROM split"

VALIDATION_SPLIT = f"""
WITH {PANEL_SPLIT_CTES}, {build_holdout_ctes("train", "inner_split", 15, "validation", "fit")}
SELECT * FROM inner_split"""

CLASS_WEIGHTS = f"""
WITH {PANEL_SPLIT_CTES},
sizes AS (
    SELECT cancer_type, count(*) FILTER (subset = 'train') AS n_train,
           count(*) FILTER (subset = 'test') AS n_test
    FROM split GROUP BY cancer_type)
SELECT cancer_type, (row_number() OVER (ORDER BY cancer_type) - 1)::INT AS class_idx, n_train,
       n_test, sum(n_train) OVER () / (count(*) OVER () * n_train) AS class_weight
FROM sizes"""

PROPORTIONAL_SAMPLE = f"""
WITH {SAMPLING_CTES},
floors AS (
    SELECT cancer_type, count(*) AS m,
           least(m, greatest(1, 3000 * m // sum(count(*)) OVER ()))::BIGINT AS base
    FROM drawn GROUP BY cancer_type),
gaps AS (
    SELECT *, (least(3000, sum(m) OVER ()) - sum(base) OVER ())::BIGINT AS spare FROM floors),
turns AS (SELECT *, unnest(range(abs(spare))) AS turn FROM gaps),
taken AS (
    SELECT *, if(spare > 0, m - base, base - 1) - turn AS room FROM turns WHERE room > 0
    QUALIFY row_number() OVER (ORDER BY room DESC, m DESC, cancer_type) <= abs(spare)),
quotas AS (
    SELECT cancer_type, (floors.base + coalesce(sum(sign(spare)), 0))::BIGINT AS quota
    FROM floors LEFT JOIN taken USING (cancer_type) GROUP BY cancer_type, floors.base)
SELECT patient_barcode, cancer_type, class_size, quota
FROM drawn JOIN quotas USING (cancer_type) WHERE draw_rank <= quota"""

EQUAL_QUOTA_SAMPLE = f"""
WITH {SAMPLING_CTES},
marked AS (
    SELECT *, draw_rank <= (SELECT greatest(1, 3000 // count(DISTINCT cancer_type)) FROM drawn)
               AS in_quota
    FROM drawn)
SELECT patient_barcode, cancer_type, if(in_quota, 'quota', 'fill') AS drawn_by FROM marked
QUALIFY in_quota OR row_number() OVER (ORDER BY in_quota DESC, lot) <= 3000"""

CAPPED_SAMPLE = f"""
WITH {SAMPLING_CTES}
SELECT patient_barcode, cancer_type, draw_rank, class_size FROM drawn WHERE draw_rank <= 200"""
