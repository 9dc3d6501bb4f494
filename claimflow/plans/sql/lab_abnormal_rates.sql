, r AS (
    SELECT test_code, abnormal_flag, value_num,
        regexp_full_match(coalesce(reference_range, ''), '(-?[0-9]+(\.[0-9]+)?)-(-?[0-9]+(\.[0-9]+)?)') AS ranged,
        TRY_CAST(regexp_extract(reference_range, '^(-?[0-9]+(\.[0-9]+)?)-(-?[0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) AS lo,
        TRY_CAST(regexp_extract(reference_range, '^(-?[0-9]+(\.[0-9]+)?)-(-?[0-9]+(\.[0-9]+)?)$', 3) AS DOUBLE) AS hi
    FROM labs_latest
    WHERE result_status IS DISTINCT FROM 'cancelled' AND value_num IS NOT NULL
), f AS (
    SELECT *, ranged AND value_num < lo AS below, ranged AND value_num > hi AS above FROM r
)
SELECT test_code, count(*) AS results, count(*) FILTER (WHERE ranged) AS with_range,
       count(*) FILTER (WHERE below) AS below, count(*) FILTER (WHERE above) AS above,
       CASE WHEN count(*) FILTER (WHERE ranged) > 0 THEN CAST(round(CAST(CAST(
           (count(*) FILTER (WHERE below) + count(*) FILTER (WHERE above)) * 100.0 / count(*) FILTER (WHERE ranged)
           AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS abnormal_pct,
       count(*) FILTER (WHERE ranged AND abnormal_flag IS NOT NULL
                        AND abnormal_flag <> CASE WHEN below THEN 'L' WHEN above THEN 'H' ELSE 'N' END) AS flag_mismatches
FROM f GROUP BY test_code
