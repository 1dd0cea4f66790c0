-- Gap-free daily signal calendar.
WITH sig AS (
    SELECT "date", coalesce(holiday_flag, 0) AS holiday_flag, temperature,
           CASE WHEN promotion_intensity IS NULL OR isnan(promotion_intensity) THEN 0.0
                ELSE promotion_intensity END AS promotion_intensity
    FROM external_signals WHERE "date" IS NOT NULL
), per_day AS (
    SELECT "date", max(holiday_flag) AS holiday_flag, avg(temperature) AS temperature,
           avg(promotion_intensity) AS promotion_intensity, count(*) AS source_rows
    FROM sig GROUP BY 1
), cal AS (
    SELECT CAST(unnest(generate_series(min("date"), max("date"), INTERVAL 1 DAY)) AS DATE) AS "date" FROM sig
), filled AS (
    SELECT c."date", p.holiday_flag, p.temperature, p.promotion_intensity,
           coalesce(p.source_rows, 0) AS source_rows, p.source_rows IS NULL AS is_missing
    FROM cal c LEFT JOIN per_day p USING ("date")
)
SELECT * FROM filled
