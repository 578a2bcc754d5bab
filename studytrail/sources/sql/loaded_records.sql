-- The data records of the loaded files, each as a map from header name to value.
SELECT path, table_name, map(header, list_resize([
    CASE WHEN field NOT IN (
        '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN field END FOR field IN fields
], len(header))) AS record
FROM csv_records
JOIN loaded_files USING (path, table_name)
WHERE record_number > 1
