"""DuckDB SQL reference implementations of the evaluation queries."""

from tickloom.queries.backtests_sql import CLEAN_PREDICTIONS

_WEIGHTED_F1 = " + ".join(f"""avg((label = {value})::INT) * coalesce(
        2 * count(*) FILTER (label = {value} AND prediction = {value})
        / nullif(count(*) FILTER (label = {value}) + count(*) FILTER (prediction = {value}), 0), 0)
    """ for value in (0, 1))

EVALUATE_PREDICTIONS = f"""
WITH labelled AS (
    SELECT *, raw_prediction[2] AS score FROM predictions
    WHERE label IN (0, 1) AND isfinite(prediction)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, model ORDER BY score)
        + (count(*) OVER (PARTITION BY run_id, model, score) - 1) / 2 AS mean_rank
    FROM labelled WHERE isfinite(score)
)
SELECT * FROM (
    SELECT run_id, model, count(*) AS test_rows, avg((prediction = label)::INT) AS accuracy,
        {_WEIGHTED_F1} AS f1
    FROM labelled GROUP BY run_id, model
) LEFT JOIN (
    SELECT run_id, model, (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS area_under_roc
    FROM ranked GROUP BY run_id, model
) USING (run_id, model)
"""

ROC_CURVE = """
SELECT DISTINCT model, threshold,
    count(*) FILTER (label = 1) OVER from_top AS true_positives,
    count(*) FILTER (label = 0) OVER from_top AS false_positives,
    true_positives / nullif(count(*) FILTER (label = 1) OVER whole, 0) AS true_positive_rate,
    false_positives / nullif(count(*) FILTER (label = 0) OVER whole, 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS "precision"
FROM (SELECT model, label, probability[2] AS threshold FROM predictions)
WHERE label IN (0, 1) AND isfinite(threshold)
WINDOW whole AS (PARTITION BY model), from_top AS (PARTITION BY model ORDER BY threshold DESC)
"""

CALIBRATION_TABLE = """
SELECT run_id, model, least(9, floor(10 * p))::INT AS bucket, count(*) AS row_count,
    avg(p) AS mean_probability, avg(label) AS up_share, avg((p - label) ** 2) AS brier_score
FROM (SELECT *, probability[2] AS p FROM predictions)
WHERE label IN (0, 1) AND isfinite(p) AND p BETWEEN 0 AND 1 GROUP BY ALL
"""

MODEL_AGREEMENT = f"""
WITH verdicts AS (
    SELECT *, trunc(prediction) AS class, class = label AS is_right
    FROM ({CLEAN_PREDICTIONS}) WHERE label IN (0, 1)
)
SELECT a.run_id, a.model AS model_a, b.model AS model_b, count(*) AS shared_rows,
    avg((a.class = b.class)::INT) AS agreement,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right,
    (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM verdicts AS a JOIN verdicts AS b USING (run_id, ticker, date)
WHERE a.model < b.model GROUP BY a.run_id, a.model, b.model
"""
