-- Missing, repeated and empty signal days and values.
WITH t AS (SELECT count(*) AS n FROM external_signals),
dup AS (SELECT coalesce(sum(c), 0) AS f FROM (SELECT count(*) AS c FROM external_signals
        WHERE "date" IS NOT NULL GROUP BY "date" HAVING count(*) > 1)),
r AS (
    SELECT count(*) FILTER (WHERE "date" IS NULL) AS date_not_null,
           count(*) FILTER (WHERE holiday_flag IS NULL) AS holiday_flag_not_null,
           count(*) FILTER (WHERE temperature IS NULL) AS temperature_not_null,
           count(*) FILTER (WHERE promotion_intensity IS NULL OR isnan(promotion_intensity)
                            OR promotion_intensity < 0 OR promotion_intensity > 1) AS promotion_intensity_valid,
           coalesce(datediff('day', min("date"), max("date")) + 1, 0) - count(DISTINCT "date") AS no_missing_days
    FROM external_signals
), l AS (
    SELECT 'date_not_null' AS rule, date_not_null AS failed_rows FROM r
    UNION ALL SELECT 'date_unique', f FROM dup
    UNION ALL SELECT 'holiday_flag_not_null', holiday_flag_not_null FROM r
    UNION ALL SELECT 'temperature_not_null', temperature_not_null FROM r
    UNION ALL SELECT 'promotion_intensity_valid', promotion_intensity_valid FROM r
    UNION ALL SELECT 'no_missing_days', no_missing_days FROM r
)
SELECT rule, (SELECT n FROM t) AS total_rows, failed_rows, failed_rows = 0 AS passed FROM l
