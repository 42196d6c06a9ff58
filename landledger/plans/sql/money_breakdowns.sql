-- Billions per kind, dimension and member.
-- uses: fact_money
SELECT run_id, model_year, money_kind, dimension, member, coalesce(sum(amount), 0) / 1e9 AS billions
FROM (SELECT *, unnest(['irrigation', 'type', 'source', 'source_type', 'crop_lvstk']) AS dimension,
             unnest([irrigation, money_type, source, source_type, crop_lvstk]) AS member
      FROM fact_money)
WHERE member IS NOT NULL
GROUP BY ALL
