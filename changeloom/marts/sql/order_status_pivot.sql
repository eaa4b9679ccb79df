SELECT customer_id, statuses.status,
    sum(total_amount) FILTER (o.status = statuses.status) AS total_amount
FROM current_orders o, (SELECT DISTINCT status FROM current_orders) AS statuses
GROUP BY ALL
