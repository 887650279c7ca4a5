-- Every heading of every cumulative file, with its date if it is one.
SELECT *, CAST(CASE
           WHEN regexp_full_match(heading, '\d\d?/\d\d?/\d{4}') THEN try_strptime(heading, '%m/%d/%Y')
           WHEN regexp_full_match(heading, '\d\d?/\d\d?/\d\d')
               THEN try_strptime(heading[:-3] || '20' || heading[-2:], '%m/%d/%Y')
           WHEN regexp_full_match(heading, '\d{4}-\d\d?-\d\d?') THEN try_strptime(heading, '%Y-%m-%d')
       END AS DATE) AS reportdate
FROM (
    SELECT file_id, generate_subscripts(headings, 1)::INTEGER AS column_no, unnest(headings) AS heading
    FROM feed_files
)
