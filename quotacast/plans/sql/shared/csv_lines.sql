-- The non-empty lines of "uploads", their fields (null if the quoting is broken), and their sheet's header.
WITH files AS (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
               FROM uploads),
lines AS (SELECT sheet_id, uploaded_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
          FROM files),
split AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*))*') THEN
               [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1)] END AS fields
    FROM lines WHERE line != ''
)
SELECT *, first(fields) OVER sheet AS header, row_number() OVER sheet = 1 AS is_header
FROM split
WINDOW sheet AS (PARTITION BY sheet_id ORDER BY line_no)
