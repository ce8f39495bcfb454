SELECT CASE WHEN landed_on = first_day THEN 1 ELSE 2 END AS load_no,
       * EXCLUDE (file_name, landed_on, is_blank, object, first_day),
       CASE WHEN load_no = 2 THEN object ->> 'Channel' END AS Channel
FROM (SELECT *, min(landed_on) OVER () AS first_day FROM feed)
WHERE NOT is_blank
