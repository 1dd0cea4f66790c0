-- Daily sales with that day's signals.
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
), clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), daily AS (
    SELECT CAST("timestamp" AS DATE) AS sale_date, count(*) AS transactions, sum(quantity) AS units,
           coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) AS revenue
    FROM clean WHERE "timestamp" IS NOT NULL GROUP BY 1
), dss AS (
    SELECT d.sale_date, d.transactions, d.units, d.revenue, f.holiday_flag, f.temperature,
           f.promotion_intensity, coalesce(f.is_missing, true) AS signal_missing
    FROM daily d LEFT JOIN filled f ON f."date" = d.sale_date
)
SELECT * FROM dss
