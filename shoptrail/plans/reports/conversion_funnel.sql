{{funnel_by_product}}
ORDER BY views DESC, product_id
LIMIT 1000
