-- Each distinct raw quantity text and its whole value rounded half away from zero, if it fits 64 bits.
SELECT DISTINCT quantity AS raw_value, CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END AS parsed
FROM raw_order_items
WHERE quantity IS NOT NULL
