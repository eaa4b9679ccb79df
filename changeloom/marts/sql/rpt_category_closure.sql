WITH RECURSIVE walks (ancestor_id, descendant_id, depth, ancestor_name, descendant_name) AS (
    SELECT category_id, category_id, 0, category_name, category_name FROM categories
    UNION
    SELECT ancestor_id, category_id, depth + 1, ancestor_name, category_name
    FROM walks JOIN categories
        ON category_id > descendant_id AND (31 * descendant_id::HUGEINT + category_id) % 3 = 0
    WHERE depth < 5
)
SELECT * FROM walks
