-- New phones of each day, and how many of them are active on each later day.
WITH t AS (SELECT f[2] AS phone, CASE WHEN regexp_full_match(regexp_replace(f[1], '^\x{FEFF}', ''), '[0-9]{13}')
            THEN CAST(regexp_replace(f[1], '^\x{FEFF}', '') AS BIGINT) END AS ms FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM flow_lines) WHERE len(f) >= 5),
active AS (SELECT DISTINCT phone, CAST(epoch_ms(ms) AS DATE) AS day FROM t WHERE ms IS NOT NULL),
first AS (SELECT phone, min(day) AS first_day FROM active GROUP BY 1),
new AS (SELECT first_day, count(*) AS phones FROM first GROUP BY 1),
days AS (SELECT DISTINCT day FROM active),
back AS (SELECT first_day, day, count(*) AS active FROM first JOIN active USING (phone) GROUP BY ALL)
SELECT first_day, day, phones, coalesce(active, 0) AS active, coalesce(active, 0) / phones AS share
FROM new JOIN days ON day >= first_day LEFT JOIN back USING (first_day, day)
