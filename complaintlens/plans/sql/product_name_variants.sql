SELECT lower(regexp_replace(product, '^\s+|\s+$', '', 'g')) AS folded,
  list_sort(list(DISTINCT product)) AS spellings, count(*) AS row_count
FROM typed WHERE product IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT product) > 1
