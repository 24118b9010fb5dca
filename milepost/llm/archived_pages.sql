-- Each page's payload, stored under the smallest id that has it and revisited by the others.
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + (('0x' || substr(digest, 1 + 5 * (n // 4), 5))::INT >> (15 - 5 * (n % 4))) % 32
       ]), '') AS payload_digest,
       if(row_number() OVER w = 1, 'response', 'revisit') AS record_type,
       if(row_number() OVER w = 1, NULL, first_value(page_id) OVER w) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest FROM pages)
WINDOW w AS (PARTITION BY payload ORDER BY page_id)
