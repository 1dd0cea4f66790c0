-- Category revenue on high- against low-promotion days.
WITH sig AS (
    SELECT "date", CASE WHEN promotion_intensity IS NULL OR isnan(promotion_intensity) THEN 0.0
                        ELSE promotion_intensity END AS p
    FROM external_signals WHERE "date" IS NOT NULL
), per_day AS (SELECT "date", avg(p) AS p FROM sig GROUP BY 1),
clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), r AS (
    SELECT lower(trim(nfc_normalize(c.category))) AS category, c.validated_revenue AS v, CAST(c."timestamp" AS DATE) AS sale_date,
           s.p >= 0.5 AS high
    FROM clean c JOIN per_day s ON s."date" = CAST(c."timestamp" AS DATE)
    WHERE c."timestamp" IS NOT NULL
), days AS (
    SELECT count(DISTINCT sale_date) FILTER (WHERE high) AS hd,
           count(DISTINCT sale_date) FILTER (WHERE NOT high) AS ld FROM r
), agg AS (
    SELECT category, coalesce(sum(v) FILTER (WHERE high AND NOT isnan(v)), 0.0) AS h,
           coalesce(sum(v) FILTER (WHERE NOT high AND NOT isnan(v)), 0.0) AS l
    FROM r GROUP BY 1
), o AS (
    SELECT category, hd AS high_days, ld AS low_days,
           CASE WHEN hd > 0 THEN h / hd END AS avg_high_revenue,
           CASE WHEN ld > 0 THEN l / ld END AS avg_low_revenue
    FROM agg, days
)
SELECT *, CASE WHEN avg_low_revenue <> 0 THEN avg_high_revenue / avg_low_revenue - 1 END AS lift FROM o
