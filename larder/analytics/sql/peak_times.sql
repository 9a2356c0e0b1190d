WITH fact AS $gold_order_fact
SELECT time_unit,
       (row_number() OVER (PARTITION BY time_unit ORDER BY count(*) DESC, time_value))::INT
           AS peak_rank,
       time_value, count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY time_unit) AS line_share
FROM (
    SELECT 'hour' AS time_unit, order_hour_of_day AS time_value
    FROM fact WHERE order_hour_of_day BETWEEN 0 AND 23
    UNION ALL
    SELECT 'weekday', order_dow FROM fact WHERE order_dow BETWEEN 0 AND 6
)
GROUP BY time_unit, time_value
QUALIFY peak_rank <= 3
