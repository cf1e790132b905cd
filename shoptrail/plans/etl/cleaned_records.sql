-- The rows of the relation "records" as Silver rows, each with its landed_at.
SELECT {{silver_columns}}, landed_at FROM ({{cleaned_values}})
