"""DuckDB SQL reference implementations of the cost queries."""

from tickloom.queries.inputs_sql import finite_or_null_sql
from tickloom.queries.runs_sql import AUDIT_RUNS, RUN_CATALOG

FLEET_COST = f"""
SELECT *,
    (CASE instance_type WHEN 't3_medium' THEN 0.0418 WHEN 't3_large' THEN 0.0835 END)::DOUBLE
        AS hourly_rate_usd,
    hours * hourly_rate_usd * instances AS cost_usd,
    CASE WHEN hourly_rate_usd IS NULL THEN 'unknown_instance'
        WHEN hours IS NULL THEN 'missing_hours' ELSE 'ok' END AS status
FROM (
    SELECT DISTINCT ON (usage_id) usage_id, run_id,
        coalesce(instance_type, 't3_large') AS instance_type,
        coalesce(instances, 1) AS instances, {finite_or_null_sql("hours")} AS hours
    FROM instance_usage
)
"""

RUN_COST_ATTRIBUTION = f"""
SELECT coalesce(outcome, 'no_run') AS outcome, experiment_model, ticker_limit,
    count(DISTINCT known.run_id) AS runs, count(*) AS rentals,
    count(*) - count(cost_usd) AS unpriced_rentals, coalesce(sum(cost_usd), 0) AS cost_usd
FROM ({FLEET_COST}) AS rented
LEFT JOIN (FROM ({RUN_CATALOG}) JOIN ({AUDIT_RUNS}) USING (run_id)) AS known
    ON rented.run_id = known.run_id
GROUP BY ALL
"""

RUNTIME_BY_ENGINE = f"""
SELECT engine, ticker_count, count(seconds) AS timings, avg(seconds) AS mean_runtime_seconds,
    avg(seconds / 3600 * 0.0835) AS mean_cost_usd, sum(seconds / 3600 * 0.0835) AS total_cost_usd
FROM (SELECT *, {finite_or_null_sql("runtime_seconds")} AS seconds FROM benchmark_timings)
WHERE engine IS NOT NULL AND ticker_count IS NOT NULL GROUP BY ALL
"""

BEST_PARTITION_COUNT = """
SELECT *, first(median_seconds) OVER (w ORDER BY partitions) / median_seconds AS speedup,
    row_number() OVER (w ORDER BY median_seconds, partitions) = 1 AS is_best
FROM (
    SELECT engine, ticker_count, partitions, count(*) AS timings,
        median(runtime_seconds) AS median_seconds
    FROM benchmark_timings
    WHERE engine IS NOT NULL AND ticker_count IS NOT NULL AND partitions IS NOT NULL
        AND isfinite(runtime_seconds) AND runtime_seconds > 0
    GROUP BY ALL
) WINDOW w AS (PARTITION BY engine, ticker_count)
"""
