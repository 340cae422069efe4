WITH days AS (
    SELECT sale_date, count(txn_id) AS sale_count, coalesce(sum(total_amount), 0) AS revenue
    FROM sale_calendar LEFT JOIN dated_sales USING (sale_date) GROUP BY sale_date
), trend AS (
    SELECT *, avg(revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING) AS revenue_7d_mean,
           sum(revenue) OVER (PARTITION BY year(sale_date) ORDER BY sale_date) AS revenue_ytd,
           (SELECT quantile_disc(e.revenue, 0.5) FROM days e
            WHERE days.sale_date - e.sale_date IN (7, 14, 21, 28, 35)
            HAVING count(*) = 5) AS usual_revenue
    FROM days
)
SELECT *, revenue / nullif(usual_revenue, 0) AS ratio_to_usual FROM trend
