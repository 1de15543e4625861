-- Non-null offer date text that is not an exact yyyy-MM-dd calendar date.
WITH o AS (SELECT DISTINCT ON (offer_id) offer_id, effective_date, paid_to_date FROM policy_offers),
t AS (SELECT offer_id, 'effective_date' AS column_name, effective_date AS raw_text FROM o
      UNION ALL SELECT offer_id, 'paid_to_date', paid_to_date FROM o)
SELECT offer_id, column_name, raw_text FROM t
WHERE raw_text IS NOT NULL
  AND NOT (regexp_full_match(raw_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(raw_text, '%Y-%m-%d') IS NOT NULL)
