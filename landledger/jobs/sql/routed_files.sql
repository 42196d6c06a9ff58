-- Each page with each of its data files; a page without any keeps one row.
SELECT p.site_id, p.file_id AS page_id, p.page_keyword, p.file_text AS page_text,
       d.file_id AS data_file_id, d.file_path, d.name, d.file_text
FROM site_files p
LEFT JOIN (SELECT *, string_split(file_path, '/')[-1] AS name
           FROM site_files WHERE page_keyword IS NULL) d
       ON d.site_id = p.site_id AND contains(name, p.page_keyword) AND NOT contains(name, 'html')
WHERE p.page_keyword IS NOT NULL
