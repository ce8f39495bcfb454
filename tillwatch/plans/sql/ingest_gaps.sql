SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS stopped_at,
       ingested_at AS resumed_at,
       (epoch_us(resumed_at) - epoch_us(stopped_at)) / 1000000 AS gap_seconds
FROM bronze
QUALIFY gap_seconds >= 900
