SELECT arrival_id,
       before // 50 + 1 AS batch_no,
       (before % 50 + 1)::INTEGER AS place_in_batch,
       TIMESTAMP '2025-01-01' + to_seconds(before // 50 * 5) AS replay_time
FROM (
    SELECT arrival_id,
           row_number() OVER (ORDER BY invoice_date NULLS LAST, arrival_id) - 1 AS before
    FROM bronze
)
