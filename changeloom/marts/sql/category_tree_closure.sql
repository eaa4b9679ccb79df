WITH RECURSIVE walks (ancestor_id, descendant_id, depth) AS (
    SELECT category_id, category_id, 0 FROM categories
    UNION
    SELECT ancestor_id, category_id, depth + 1
    FROM walks JOIN categories ON parent_category_id = descendant_id
    WHERE depth < 5
)
SELECT ancestor_id, descendant_id, min(depth) AS depth FROM walks GROUP BY ALL
