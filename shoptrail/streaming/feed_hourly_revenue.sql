WITH event_history AS ({{silver_transform}})
{{hourly_revenue}}
