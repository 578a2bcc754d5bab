-- The records of each loadable file as lists of fields; record 1 is the header.
SELECT path, table_name, record_number,
    [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (
    SELECT path, table_name,
        unnest(records) AS record, generate_subscripts(records, 1) AS record_number
    FROM (
        SELECT path, regexp_extract(path, '^[^/]+/([^/]+)\.csv$', 1) AS table_name,
            regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
        FROM landing_files
    )
    WHERE table_name <> ''
)
