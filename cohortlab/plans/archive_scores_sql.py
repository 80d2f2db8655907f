"""DuckDB reference queries used to test the evaluation jobs."""

COUNT_CTES = """
counted AS (
    SELECT DISTINCT p.*, class_names, len(class_names) AS k
    FROM model_predictions p JOIN model_runs USING (run_id)
    WHERE y_true BETWEEN 0 AND k - 1 AND y_pred BETWEEN 0 AND k - 1),
models AS (SELECT DISTINCT run_id, model_name, class_names, k FROM counted),
grid_rows AS (SELECT *, unnest(range(k))::INT AS y_true FROM models),
grid AS (SELECT *, unnest(range(k))::INT AS y_pred FROM grid_rows),
counts AS (SELECT run_id, model_name, y_true, y_pred, count(*) AS n FROM counted GROUP BY ALL),
confusion AS (
    SELECT run_id, model_name, y_true, y_pred, class_names[y_true + 1] AS true_class,
           class_names[y_pred + 1] AS predicted_class, coalesce(n, 0) AS n_samples,
           sum(n_samples) OVER (PARTITION BY run_id, model_name, y_true)::BIGINT AS support,
           sum(n_samples) OVER (PARTITION BY run_id, model_name, y_pred)::BIGINT AS predicted,
           n_samples / greatest(support, 1) AS rate
    FROM grid LEFT JOIN counts USING (run_id, model_name, y_true, y_pred)),
classes AS (
    SELECT run_id, model_name, y_true AS class_idx, true_class AS class_name, support, predicted,
           n_samples AS correct, correct / greatest(predicted, 1) AS p, rate AS r,
           2 * correct / greatest(support + predicted, 1) AS f
    FROM confusion WHERE y_true = y_pred),
scores AS (
    SELECT run_id, model_name, sum(support)::BIGINT AS n_samples,
           sum(correct) / sum(support) AS accuracy,
           avg(r) FILTER (support > 0) AS balanced_accuracy,
           avg(p) AS macro_precision, avg(r) AS macro_recall, avg(f) AS macro_f1,
           sum(p * support) / sum(support) AS weighted_precision,
           sum(r * support) / sum(support) AS weighted_recall,
           sum(f * support) / sum(support) AS weighted_f1
    FROM classes WHERE support + predicted > 0 GROUP BY ALL),
metrics AS (
    SELECT run_id, model_name,
           row_number() OVER (PARTITION BY run_id ORDER BY round(macro_f1, 9) DESC, model_name)::INT
               AS rank,
           * EXCLUDE (run_id, model_name)
    FROM scores)"""

AUC_CTES = f"""{COUNT_CTES},
class_scores AS (
    SELECT run_id, model_name, k, y_true, unnest(y_proba) AS score,
           generate_subscripts(y_proba, 1) - 1 AS class_idx
    FROM counted),
mid_ranks AS (
    SELECT *, y_true = class_idx AS is_positive,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM class_scores WHERE k > 2 OR class_idx = 1
    WINDOW by_score AS (PARTITION BY run_id, model_name, class_idx ORDER BY score)),
class_auc AS (
    SELECT run_id, model_name, count(*) FILTER (is_positive) AS n_positive,
           (sum(mid_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * (count(*) - n_positive), 0) AS auc
    FROM mid_ranks GROUP BY run_id, model_name, class_idx),
defined AS (
    SELECT run_id, model_name, k,
           k > 1 AND count(DISTINCT y_true) = k AND count(*) = count(*) FILTER (
               len(y_proba) = k AND len(list_filter(y_proba, lambda x: isfinite(x))) = k) AS has_auc
    FROM counted GROUP BY run_id, model_name, k),
curves AS (
    SELECT run_id, model_name, if(k > 2, 'ovr_macro', 'binary') AS kind,
           avg(auc) FILTER (has_auc) AS roc_auc
    FROM defined LEFT JOIN class_auc USING (run_id, model_name) GROUP BY ALL)"""

MODEL_METRICS = f"WITH {COUNT_CTES} SELECT * FROM metrics"

ROC_AUC = f"WITH {AUC_CTES} SELECT * FROM curves"

CONFUSION_CELLS = (
    f"WITH {COUNT_CTES} SELECT * EXCLUDE (support, predicted) FROM confusion"
)

CLASS_REPORTS = f"""
WITH {COUNT_CTES}
SELECT run_id, model_name, class_idx AS row_no, class_name, p AS "precision", r AS recall,
       f AS f1_score, support::DOUBLE AS support
FROM classes
UNION ALL SELECT run_id, model_name, k::INT, 'accuracy', accuracy, accuracy, accuracy, accuracy
FROM metrics JOIN models USING (run_id, model_name)
UNION ALL SELECT run_id, model_name, count(*)::INT + 1, 'macro avg', avg(p), avg(r), avg(f),
                 sum(support)
FROM classes GROUP BY run_id, model_name
UNION ALL SELECT run_id, model_name, k::INT + 2, 'weighted avg', weighted_precision,
                 weighted_recall, weighted_f1, n_samples
FROM metrics JOIN models USING (run_id, model_name)"""

CLASS_ACCURACY = f"""
WITH {COUNT_CTES}
SELECT run_id, model_name, class_idx, class_name, support, correct,
       correct / nullif(support, 0) AS class_recall, r AS class_accuracy,
       row_number() OVER (PARTITION BY run_id, model_name
                          ORDER BY class_recall NULLS LAST, class_idx)::INT AS weakness_rank
FROM classes"""

TOP_MISCLASSIFICATIONS = f"""
WITH {COUNT_CTES}
SELECT run_id, model_name,
       row_number() OVER (PARTITION BY run_id, model_name
                          ORDER BY rate DESC, n_samples DESC, y_true, y_pred)::INT AS rank,
       true_class, predicted_class,
       true_class || ' ' || chr(8594) || ' ' || predicted_class AS pair_label,
       n_samples, rate AS error_rate
FROM confusion WHERE y_true <> y_pred AND n_samples > 0 QUALIFY rank <= 15"""

BEST_MODEL_CONFUSION = f"""
WITH {COUNT_CTES},
entries AS (
    SELECT *, 'overall' AS contest FROM metrics
    UNION ALL SELECT *, 'classical' FROM metrics WHERE model_name <> 'MLP'),
winners AS (
    SELECT run_id, contest, model_name, macro_f1 FROM entries
    QUALIFY rank = min(rank) OVER (PARTITION BY run_id, contest))
SELECT run_id, contest, y_true, y_pred, model_name, macro_f1, n_samples, rate
FROM winners JOIN confusion USING (run_id, model_name)"""

PARTITION_AGREEMENT = f"""
WITH {COUNT_CTES},
joint AS (
    SELECT run_id, model_name, scores.n_samples AS n,
           sum(c.n_samples * (c.n_samples - 1) / 2) AS s,
           sum(c.n_samples * ln(rate * scores.n_samples / predicted)) / n AS information
    FROM confusion c JOIN scores USING (run_id, model_name) WHERE c.n_samples > 0
    GROUP BY run_id, model_name, scores.n_samples),
margins AS (
    SELECT run_id, model_name, sum(support * (support - 1) / 2) AS a,
           sum(predicted * (predicted - 1) / 2) AS b
    FROM classes GROUP BY ALL),
entropies AS (
    SELECT run_id, model_name, (entropy(y_true) + entropy(y_pred)) * ln(2) / 2 AS mean_entropy
    FROM counted GROUP BY ALL),
terms AS (
    SELECT *, a * b / nullif(n * (n - 1) / 2, 0) AS e
    FROM joint JOIN margins USING (run_id, model_name) JOIN entropies USING (run_id, model_name))
SELECT run_id, model_name, n AS n_samples,
       coalesce((s - e) / nullif((a + b) / 2 - e, 0), 1) AS ari,
       if(a + b = n * (n - 1), 1, information / mean_entropy) AS nmi
FROM terms"""

METRICS_IN_LONG_FORM = f"""
WITH {AUC_CTES},
wide AS (
    SELECT * EXCLUDE (rank, n_samples, kind) FROM metrics JOIN curves USING (run_id, model_name))
SELECT * FROM wide
UNPIVOT INCLUDE NULLS (score FOR metric IN (
    accuracy, balanced_accuracy, macro_precision, macro_recall, macro_f1, weighted_precision,
    weighted_recall, weighted_f1, roc_auc))"""
