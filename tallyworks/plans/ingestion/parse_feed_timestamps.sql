WITH forms(name, pattern) AS (
    VALUES ('date', '\d{4}-\d\d?-\d\d?'),
           ('datetime', '\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d'),
           ('day_first', '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d'),
           ('iso_utc', '\d{4}-\d\d?-\d\d?T\d\d:\d\d:\d\dZ')
), tried AS (
    SELECT source_file, order_id, date, name,
           try_strptime(trim(date, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S',
                                          '%Y-%m-%dT%H:%M:%SZ']) AS time
    FROM order_feed LEFT JOIN forms ON regexp_full_match(trim(date, ' '), pattern)
)
SELECT source_file, order_id, date,
       CASE WHEN name IS NOT NULL AND year(time) > 0 THEN time END AS parsed_at,
       CASE WHEN parsed_at IS NULL THEN 'unparsed' ELSE name END AS date_form
FROM tried
