SELECT product_id, revenue_cents, row_number() OVER ranking AS revenue_rank,
    revenue_cents / sum(revenue_cents) OVER () AS revenue_share,
    sum(revenue_cents) OVER ranking / sum(revenue_cents) OVER () AS cumulative_share
FROM (
    SELECT product_id, sum(round(price * 100)::BIGINT * quantity)::BIGINT AS revenue_cents
    FROM event_history
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
    GROUP BY ALL
)
WHERE revenue_cents > 0
WINDOW ranking AS (ORDER BY revenue_cents DESC, product_id)
