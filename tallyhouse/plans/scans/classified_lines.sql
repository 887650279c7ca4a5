-- Every staging line after a header, split into its fields f, with the reason to reject it if there is one.
WITH split AS (
    SELECT *, [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END, '')
        FOR field IN regexp_extract_all(coalesce(line_text, '') || ',', '("([^"]|"")*"|[^",][^,]*|),')] AS f
    FROM staged_lines
    WHERE line_no != 1
)
SELECT *, CASE
    WHEN file_layout NOT IN ('daily', 'hierarchy', 'counties', 'population') THEN 'layout'
    WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN 'quote'
    WHEN file_layout = 'daily' THEN CASE
        WHEN list_count(f[:5]) = 0 THEN 'all_null'
        WHEN length(f[1]) > 2 OR length(f[2]) > 5 OR length(f[5]) > 1 THEN 'width'
        WHEN f[3] IS DISTINCT FROM try_cast(regexp_extract(f[3], '^\d{4}-\d\d-\d\d$') AS DATE)::VARCHAR THEN 'date'
        WHEN NOT regexp_full_match(f[4], '[+-]?\d{1,18}') THEN 'number' END
    WHEN file_layout = 'hierarchy' THEN CASE
        WHEN list_count(f[:7]) = 0 THEN 'all_null'
        WHEN greatest(length(f[2]), length(f[4]), length(f[6])) > 30 OR length(f[5]) > 2 OR length(f[7]) > 2
            THEN 'width'
        WHEN NOT (regexp_full_match(f[1], '[+-]?\d{1,9}') AND regexp_full_match(f[3], '[+-]?\d{1,9}'))
            THEN 'number' END
    WHEN file_layout = 'counties' THEN CASE
        WHEN list_count(f[:3]) = 0 THEN 'all_null'
        WHEN length(f[1]) > 2 OR length(f[2]) > 5 OR length(f[3]) > 100 THEN 'width' END
    ELSE CASE
        WHEN list_count(f[:4]) = 0 THEN 'all_null'
        WHEN length(f[1]) > 2 OR length(f[2]) > 5 THEN 'width'
        WHEN NOT (regexp_full_match(f[3], '[+-]?\d{1,18}') AND regexp_full_match(f[4], '[+-]?\d{1,18}'))
            THEN 'number' END
    END AS reason
FROM split
