WITH lines AS (
    SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM comment_csv_lines
),
quoted AS (
    SELECT *, length(line) - length(replace(line, '"', '')) AS n_quotes FROM lines
),
running AS (
    SELECT *, sum(n_quotes) OVER (PARTITION BY file_name ORDER BY line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_quotes
    FROM quoted
),
marked AS (
    SELECT *, line = '' AND (cum_quotes - n_quotes) % 2 = 0 AS blank FROM running
),
ending AS (
    SELECT *, cum_quotes % 2 = 0 AND NOT blank AS ends FROM marked
),
numbered AS (
    SELECT *, coalesce(sum(CASE WHEN ends THEN 1 ELSE 0 END)
                       OVER (PARTITION BY file_name ORDER BY line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS record_no
    FROM ending
),
records AS (
    SELECT file_name, CAST(record_no AS BIGINT) AS record_no, string_agg(line, chr(10) ORDER BY line_no) AS text
    FROM numbered WHERE NOT blank
    GROUP BY file_name, record_no
),
split AS (
    SELECT file_name, record_no, text,
           list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                          lambda f: CASE WHEN f = '' THEN NULL
                                         WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"')
                                         ELSE f END) AS fields
    FROM records
),
headers AS (
    SELECT file_name, fields AS header FROM split WHERE record_no = 0
),
checked AS (
    SELECT s.file_name, s.record_no, s.text, s.fields,
           CASE WHEN s.fields IS NOT DISTINCT FROM h.header THEN 'header_repeat'
                WHEN len(s.fields) <> 3 THEN 'bad_field_count'
                WHEN NOT (s.fields[2] IS NULL OR s.fields[2] = ''
                          OR (regexp_full_match(s.fields[2], '-?[0-9]+')
                              AND TRY_CAST(s.fields[2] AS BIGINT) IS NOT NULL)) THEN 'bad_userid'
           END AS reason
    FROM split AS s LEFT JOIN headers AS h ON h.file_name = s.file_name
    WHERE s.record_no > 0
)
SELECT file_name, record_no, fields[1] AS creator_name, TRY_CAST(nullif(fields[2], '') AS BIGINT) AS userid,
       fields[3] AS comment
FROM checked
WHERE reason IS NULL
