"""Reference SQL (DuckDB dialect) for the threshold metrics, over the view
``holdout_scores``.  Cumulative counts are written as correlated sums, the
plainest statement of "rows scoring at or above the threshold"."""

from __future__ import annotations


def _counts(score: str) -> str:
    return f"""rows_ AS (
  SELECT run_id, feature_set, model, {score} AS score, label > 0.5 AS positive
  FROM holdout_scores WHERE label IS NOT NULL AND {score} IS NOT NULL
),
thresholds AS (SELECT DISTINCT run_id, score AS threshold FROM rows_),
runs AS (
  SELECT run_id, max(feature_set) AS feature_set, max(model) AS model,
         count_if(positive) AS n_pos, count_if(NOT positive) AS n_neg
  FROM rows_ GROUP BY run_id
),
counts AS (
  SELECT t.run_id, t.threshold,
    (SELECT count_if(r.positive) FROM rows_ r WHERE r.run_id = t.run_id AND r.score >= t.threshold) AS tp,
    (SELECT count_if(NOT r.positive) FROM rows_ r WHERE r.run_id = t.run_id AND r.score >= t.threshold) AS fp,
    (SELECT count_if(r.positive) FROM rows_ r WHERE r.run_id = t.run_id AND r.score = t.threshold) AS pos,
    (SELECT count_if(NOT r.positive) FROM rows_ r WHERE r.run_id = t.run_id AND r.score = t.threshold) AS neg
  FROM thresholds t
),
metrics AS (
  SELECT c.*, u.feature_set, u.model, u.n_pos, u.n_neg,
    CASE WHEN u.n_pos = 0 THEN 0.0 ELSE c.tp / u.n_pos END AS recall,
    c.tp / (c.tp + c.fp) AS precision
  FROM counts c JOIN runs u USING (run_id)
),
full_ AS (
  SELECT *,
    CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
    CASE WHEN precision + recall = 0 THEN NULL ELSE precision * recall / (precision + recall) END AS half_f1
  FROM metrics
)"""


PREDICTION_METRICS_CTE = _counts("prediction")
PROBABILITY_METRICS_CTE = _counts("probability")

THRESHOLD_CONFUSION_SQL = f"WITH {PREDICTION_METRICS_CTE}\nSELECT run_id, threshold, tp, fp, n_pos, n_neg FROM full_"
RECALL_BY_THRESHOLD_SQL = f"WITH {PREDICTION_METRICS_CTE}\nSELECT run_id, threshold, recall FROM full_"
PRECISION_BY_THRESHOLD_SQL = f"WITH {PREDICTION_METRICS_CTE}\nSELECT run_id, threshold, precision FROM full_"
F1_BY_THRESHOLD_SQL = f"WITH {PREDICTION_METRICS_CTE}\nSELECT run_id, threshold, f1 FROM full_"
HALF_F1_BY_THRESHOLD_SQL = f"WITH {PREDICTION_METRICS_CTE}\nSELECT run_id, threshold, half_f1 FROM full_"
METRICS_BY_RUN_SQL = (f"WITH {PREDICTION_METRICS_CTE}\n"
                      "SELECT feature_set, model, run_id, threshold, recall, precision, f1, half_f1 FROM full_")
PROBABILITY_CURVE_BY_RUN_SQL = (f"WITH {PROBABILITY_METRICS_CTE}\n"
                                "SELECT run_id, threshold, tp, fp, recall, precision, f1 FROM full_")

# Trapezoids between consecutive curve points, taken in descending threshold order.
ROC_AUC_BY_RUN_SQL = f"""WITH {PROBABILITY_METRICS_CTE},
pts AS (
  SELECT run_id, n_pos, n_neg, tp, fp,
    lag(tp, 1, 0) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS tp0,
    lag(fp, 1, 0) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS fp0
  FROM full_
)
SELECT run_id, max(n_pos) AS n_pos, max(n_neg) AS n_neg,
  CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
       THEN sum((fp - fp0) / max_neg * (tp + tp0) / 2.0 / max_pos) END AS roc_auc
FROM (SELECT *, max(n_pos) OVER (PARTITION BY run_id) AS max_pos, max(n_neg) OVER (PARTITION BY run_id) AS max_neg FROM pts)
GROUP BY run_id"""

PR_AUC_BY_RUN_SQL = f"""WITH {PROBABILITY_METRICS_CTE},
pts AS (
  SELECT run_id, n_pos, recall, precision,
    lag(recall, 1, 0.0) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS r0,
    coalesce(lag(precision) OVER (PARTITION BY run_id ORDER BY threshold DESC), precision) AS p0
  FROM full_
)
SELECT run_id, CASE WHEN max(n_pos) > 0 THEN sum((recall - r0) * (precision + p0) / 2.0) END AS pr_auc
FROM pts GROUP BY run_id"""

CONFUSION_MATRIX_BY_RUN_SQL = (
    "SELECT run_id, label, prediction, count(*) AS n_rows FROM holdout_scores GROUP BY run_id, label, prediction"
)

PORTFOLIO_OUTLOOK_SQL = """SELECT run_id, count_if(prediction = 1.0) AS n_late,
  count(*) - count_if(prediction = 1.0) AS n_not_late, count(*) AS n_scored
FROM holdout_scores GROUP BY run_id"""

CALIBRATION_BY_RUN_SQL = """SELECT run_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS band, count(*) AS n_rows,
  avg(probability) AS mean_probability, avg(CASE WHEN label > 0.5 THEN 1.0 ELSE 0.0 END) AS late_share
FROM holdout_scores WHERE probability IS NOT NULL AND label IS NOT NULL GROUP BY 1, 2"""
