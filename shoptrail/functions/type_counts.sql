count(*) FILTER (event_type = 'page_view') AS page_views,
count(*) FILTER (event_type = 'add_to_cart') AS adds,
count(*) FILTER (event_type = 'remove_from_cart') AS removes,
count(*) FILTER (event_type = 'purchase') AS purchases,
count(*) FILTER (event_type = 'search') AS searches
