"""Brute-force DuckDB queries to verify the exact neighbour and silhouette jobs on small tables."""

PAIR_CTES = """
points AS (
    SELECT run_id, space_name, sample_col, cancer_type,
           list_resize(coords::DOUBLE[], max(len(coords)) OVER (PARTITION BY run_id, space_name), 0)
               AS place
    FROM space_points
    WHERE len(coords) > 0 AND len(list_filter(coords, lambda x: isfinite(x))) = len(coords)),
pairs AS (
    SELECT run_id, space_name, a.sample_col, a.cancer_type, b.sample_col AS neighbour,
           b.cancer_type AS other_type, list_distance(a.place, b.place) AS distance
    FROM points a JOIN points b USING (run_id, space_name) WHERE a.sample_col <> b.sample_col)"""

NEAREST_NEIGHBOURS = f"""
WITH {PAIR_CTES}
SELECT run_id, space_name, sample_col,
       row_number() OVER (PARTITION BY run_id, space_name, sample_col
                          ORDER BY distance, neighbour)::INT AS rank,
       neighbour, distance
FROM pairs QUALIFY rank <= 15"""

SPACE_SILHOUETTES = f"""
WITH {PAIR_CTES},
means AS (
    SELECT run_id, space_name, sample_col, cancer_type, other_type, avg(distance) AS mean
    FROM pairs GROUP BY ALL),
terms AS (
    SELECT run_id, space_name, sample_col, min(mean) FILTER (other_type = cancer_type) AS a,
           min(mean) FILTER (other_type <> cancer_type) AS b
    FROM means GROUP BY ALL)
SELECT run_id, space_name, count(*) AS n_points, count(DISTINCT cancer_type) AS n_groups,
       CASE WHEN n_groups >= 2 AND n_groups < n_points
            THEN avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) END AS silhouette
FROM points LEFT JOIN terms USING (run_id, space_name, sample_col)
WHERE cancer_type IS NOT NULL GROUP BY run_id, space_name"""
