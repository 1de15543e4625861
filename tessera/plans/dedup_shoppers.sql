-- One copy of each repeated shopper row.
SELECT DISTINCT * FROM shoppers
