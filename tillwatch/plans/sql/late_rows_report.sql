SELECT arrival_id, pass_date, event_time,
       (epoch_us(front) - epoch_us(event_time)) // 1000000 AS seconds_behind,
       event_time + INTERVAL 24 HOUR <= front AS late_for_silver,
       minute + INTERVAL 90 SECOND <= front AS late_for_kpi,
       two_minutes + INTERVAL 150 SECOND <= front AS late_for_reorder
FROM (
    SELECT *, max(event_time) OVER (
        ORDER BY pass_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS front
    FROM valid
)
WHERE late_for_silver OR late_for_kpi OR late_for_reorder
