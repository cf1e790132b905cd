WITH event_history AS ({{loaded_lines}})
SELECT 'conversion_funnel' AS report, count(*) AS row_count,
    coalesce(sum(views), 0)::BIGINT AS event_total
FROM ({{conversion_funnel}})
UNION ALL
SELECT 'hourly_revenue', count(*), coalesce(sum(purchase_events), 0)::BIGINT
FROM ({{hourly_revenue}})
UNION ALL
SELECT 'top_products', count(*), coalesce(sum(view_count), 0)::BIGINT
FROM ({{top_products}})
UNION ALL
SELECT 'category_performance', count(*), coalesce(sum(total_events), 0)::BIGINT
FROM ({{category_performance}})
UNION ALL
SELECT 'daily_user_activity', count(*), coalesce(sum(total_events), 0)::BIGINT
FROM ({{daily_user_activity}})
