-- Long-form occupation indicators for every distinct shopper and category.
WITH s AS (SELECT DISTINCT * FROM shoppers),
c AS (SELECT DISTINCT occupation AS cat FROM s WHERE occupation IS NOT NULL)
SELECT customer_id, 'occupation_' || cat AS column_name,
       CAST(coalesce(occupation = cat, false) AS INTEGER) AS indicator
FROM s, c
