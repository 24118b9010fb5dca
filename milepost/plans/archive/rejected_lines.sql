-- Each invalid line with its position in its file and its leftmost fault.
WITH rejects AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY seq) AS line_no
    FROM checked_lines QUALIFY NOT valid
),
faults AS (
    SELECT seq, n::INT AS field_no,
           CASE WHEN NOT regexp_full_match(fields[n], '[+-]?[0-9]+') THEN 'not_integer'
                WHEN n = 1 AND TRY_CAST(fields[n] AS BIGINT) IS NULL THEN 'overflow'
                WHEN n > 1 AND TRY_CAST(fields[n] AS INTEGER) IS NULL THEN 'overflow' END AS fault
    FROM (SELECT seq, fields, unnest(range(1, 9)) AS n FROM rejects WHERE len(fields) >= 8)
    WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY n) = 1
)
SELECT seq, source_file, line_no, line,
       CASE WHEN fields = [''] THEN 'blank' ELSE coalesce(fault, 'too_few_fields') END AS reason,
       field_no
FROM rejects LEFT JOIN faults USING (seq)
