-- A pattern stands in for the HTML tokenizer, so this holds for pages with plain markup.
-- uses: routed_files
SELECT site_id, page_id, data_file_id, split_part(name, '.', 1) || '_csv' AS block_id,
       coalesce(file_text, '') AS block_text
FROM routed_files
WHERE data_file_id IS NOT NULL
  AND regexp_matches(page_text, '<div[^>]*\sclass=("content"|''content''|content[\s>])')
