SELECT alert_level, count(*) AS n_alerts
FROM status
WHERE alert_level <> 'OK'
GROUP BY alert_level
ORDER BY n_alerts DESC, alert_level
