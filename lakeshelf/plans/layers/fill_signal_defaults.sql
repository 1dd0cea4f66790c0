-- Signals with holiday flag and promotion defaulted to 0.
SELECT "date", coalesce(holiday_flag, 0) AS holiday_flag, temperature,
       CASE WHEN promotion_intensity IS NULL OR isnan(promotion_intensity) THEN 0.0
            ELSE promotion_intensity END AS promotion_intensity
FROM external_signals
