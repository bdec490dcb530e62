"""DuckDB SQL for the results of the basket jobs."""

_BASKET_ITEMSETS = (
    "(SELECT *, coalesce(list_distinct(item_codes), []) AS items FROM baskets)"
)

BASKET_PROFILE = f"""
SELECT count(*) AS n_baskets, coalesce(sum(len(items)), 0)::BIGINT AS n_items,
       avg(len(items)) AS mean_size
FROM {_BASKET_ITEMSETS} WHERE len(items) > 0
"""

SEQUENCE_PROFILE = f"""
SELECT count(DISTINCT shopper_id) AS n_sequences, count(*) AS n_itemsets,
       coalesce(sum(len(items)), 0)::BIGINT AS n_items,
       n_itemsets / nullif(n_sequences, 0) AS itemsets_per_sequence,
       avg(len(items)) AS items_per_itemset
FROM {_BASKET_ITEMSETS} WHERE shopper_id IS NOT NULL
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE bought AS (SELECT basket_id, unnest(items) AS item FROM {_BASKET_ITEMSETS}),
total AS (SELECT count(DISTINCT basket_id) AS n FROM bought),
holders AS (
    SELECT DISTINCT basket_id, []::INT[] AS items FROM bought
    UNION ALL
    SELECT basket_id, list_append(items, item)
    FROM holders JOIN bought USING (basket_id), total
    WHERE len(items) = 0 OR item > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY items, item) >= n
)
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS n_items, count(*) AS n_baskets
FROM holders WHERE len(items) > 0 GROUP BY items
"""
