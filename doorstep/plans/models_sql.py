"""DuckDB SQL equivalents of the model feature and baseline queries."""

from doorstep.plans.inputs_sql import HOUR_BUCKET, DURATION, WEEKDAY

TIME_FEATURES = f"""
    SELECT row_seq, {DURATION} AS duration_min, dispatch_time::DATE AS dispatch_date,
           hour(dispatch_time)::INT AS dispatch_hour, {HOUR_BUCKET} AS dispatch_hour_bucket,
           {WEEKDAY}::INT AS dispatch_weekday
    FROM deliveries"""

ZONE_CODES = """
    SELECT row_seq, zone_id,
           if(zone_id IS NULL, -1, dense_rank() OVER (ORDER BY zone_id NULLS LAST) - 1)::INT
               AS zone_code
    FROM deliveries"""

ETA_ZONE_MEAN_BASELINE = f"""
    WITH split AS (
        SELECT zone_id, {DURATION} AS duration,
               dispatch_time::DATE > max(dispatch_time::DATE) OVER () - 28 AS is_test
        FROM deliveries WHERE zone_id IS NOT NULL AND duration IS NOT NULL),
    predicted AS (
        SELECT *, coalesce(avg(duration) FILTER (NOT is_test) OVER (PARTITION BY zone_id),
                           avg(duration) FILTER (NOT is_test) OVER ()) AS guess
        FROM split)
    SELECT zone_id, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
           max(guess) AS predicted_min, avg(abs(duration - guess)) FILTER (is_test) AS mae_min
    FROM predicted GROUP BY zone_id HAVING n_test > 0"""
