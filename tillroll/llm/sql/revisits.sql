-- Which pages of archived_pages are revisits, and of which response.
SELECT page_id,
    strlen(coalesce(html, '')) AS payload_bytes,
    if(min(page_id) OVER equal = page_id, 'response', 'revisit') AS record_type,
    nullif(min(page_id) OVER equal, page_id) AS refers_to
FROM pages WINDOW equal AS (PARTITION BY coalesce(html, ''))
