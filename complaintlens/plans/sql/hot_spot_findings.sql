SELECT product_key, month, feature,
  coalesce(rating_shortfall_pct > 0, false) AS low_rating,
  coalesce(cost_excess_pct > 0, false) AS high_cost,
  concat_ws(', ',
    CASE WHEN rating_shortfall_pct > 0 THEN feature || ' is rated '
      || rtrim(rtrim(format('{:,.2f}', rating_shortfall_pct), '0'), '.') || '% less than average' END,
    CASE WHEN cost_excess_pct > 0 THEN feature || ' costs '
      || rtrim(rtrim(format('{:,.2f}', cost_excess_pct), '0'), '.') || '% more than average' END) AS finding
FROM feat WHERE rating_shortfall_pct > 0 OR cost_excess_pct > 0
