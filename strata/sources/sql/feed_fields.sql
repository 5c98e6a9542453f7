-- Each CSV record as a list of fields, and as lists of what each field is when read as a type.
WITH lines AS (
    FROM csv_feeds UNION ALL BY NAME FROM csv_reference
),
split AS (
    SELECT
        feed,
        [
            nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS field
    FROM lines
    WHERE line_no <> 1
)
SELECT
    feed,
    field,
    [
        try_cast(regexp_extract(f, '^ *([-+]?(\d+\.?\d*|\.\d+)) *$', 1) AS double) FOR f IN field
    ] AS number,
    [try_cast(trunc(n) AS int) FOR n IN number] AS whole,
    [
        CASE
            WHEN lower(trim(f, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(f, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
        END
        FOR f IN field
    ] AS flag,
    [try_cast(trim(f) AS timestamp) FOR f IN field] AS stamp
FROM split
