WITH spellings AS (
    SELECT field, spelling, count(*) AS n_lines, sum(cents) / 100 AS revenue,
           -- Full-width letters and digits lie 65248 code points above their plain forms.
           lower(array_to_string([
               CASE WHEN unicode(letter) BETWEEN 65281 AND 65374 THEN chr(unicode(letter) - 65248)
                    ELSE letter
               END
               FOR letter IN string_split(nfc_normalize(trim(spelling, ' ')), '')
           ], '')) AS folded
    FROM (
        SELECT cents,
               unnest(['stock_code', 'country']) AS field,
               unnest([stock_code, country]) AS spelling
        FROM silver
    )
    WHERE spelling IS NOT NULL
    GROUP BY field, spelling
)
SELECT * EXCLUDE (folded),
       first_value(spelling) OVER (PARTITION BY field, folded ORDER BY n_lines DESC, spelling)
           AS usual_spelling
FROM spellings
QUALIFY spelling <> usual_spelling
