WITH parts AS (
    SELECT file_key, line_no, "timestamp" AS txt,
           regexp_extract("timestamp",
               '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(Z|([+-])(\d{2}):(\d{2}))?$',
               ['y', 'mo', 'd', 'h', 'mi', 's', 'dot', 'f', 'tz', 'sg', 'oh', 'om']) AS g
    FROM bronze_lines
),
checked AS (
    SELECT file_key, line_no, g,
           coalesce(regexp_full_match(txt,
               '(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(Z|([+-])(\d{2}):(\d{2}))?'), false)
           AND g.s <= '59' AND g.y >= '0001' AND (g.sg = '' OR (g.oh <= '23' AND g.om <= '59')) AS shape_ok
    FROM parts
),
parsed AS (
    SELECT file_key, line_no,
           CASE WHEN shape_ok THEN
               try(make_timestamp(TRY_CAST(g.y AS BIGINT), TRY_CAST(g.mo AS BIGINT), TRY_CAST(g.d AS BIGINT),
                                  TRY_CAST(g.h AS BIGINT), TRY_CAST(g.mi AS BIGINT), TRY_CAST(g.s AS DOUBLE)))
               + to_microseconds(TRY_CAST(CASE WHEN g.f = '' THEN '0' ELSE rpad(g.f, 6, '0') END AS BIGINT))
               - to_minutes(CASE WHEN g.sg = '' THEN 0
                                 ELSE (TRY_CAST(g.oh AS BIGINT) * 60 + TRY_CAST(g.om AS BIGINT)) * (CASE WHEN g.sg = '-' THEN -1 ELSE 1 END) END)
           END AS timestamp_utc
    FROM checked
)
SELECT file_key, CAST(line_no AS INTEGER) AS line_no, timestamp_utc, timestamp_utc IS NOT NULL AS valid
FROM parsed
