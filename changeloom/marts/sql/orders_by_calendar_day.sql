SELECT d AS calendar_date, strftime(d, '%Y%m%d')::INT AS date_sk, year(d)::INT AS year_num,
    quarter(d)::INT AS quarter_num, 'Q' || quarter(d) AS quarter_name, month(d)::INT AS month_num,
    strftime(d, '%b') AS month_short_name, monthname(d) AS month_long_name,
    day(d)::INT AS day_of_month, dayofweek(d)::INT AS day_of_week, dayofyear(d)::INT AS day_of_year,
    week(d)::INT AS week_of_year, year_num AS fiscal_year, quarter_num AS fiscal_quarter,
    month_num AS fiscal_month, strftime(d, '%Y-%m') AS year_month,
    strftime(d, '%G-W%V') AS year_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend,
    isodow(d) <= 5 AS is_weekday, date_trunc('month', d)::DATE AS first_day_of_month,
    last_day(d) AS last_day_of_month, date_trunc('quarter', d)::DATE AS first_day_of_quarter,
    date_trunc('year', d)::DATE AS first_day_of_year, coalesce(n, 0) AS order_count,
    coalesce(total, 0) AS order_total
FROM (
    SELECT unnest(generate_series(least(min(order_date), DATE '2020-01-01'),
        greatest(max(order_date), DATE '2034-12-31'), INTERVAL 1 DAY))::DATE AS d
    FROM current_orders
)
LEFT JOIN (
    SELECT order_date AS d, count(*) AS n, sum(total_amount) AS total
    FROM current_orders GROUP BY ALL
) USING (d)
