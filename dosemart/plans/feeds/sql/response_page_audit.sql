SELECT feed, page_id, http_status,
    CASE WHEN response_body IS NULL THEN 'no_body'
         WHEN NOT json_valid(response_body) THEN 'not_json'
         WHEN hit_list IS NULL THEN 'no_hits'
         WHEN json_extract(body, '$.timed_out')::TEXT = 'true'
              OR try_cast(json_extract(body, '$.hits.total.value')::TEXT AS DOUBLE) > len(hit_list) THEN 'partial'
         WHEN len(hit_list) = 0 THEN 'empty'
         ELSE 'complete' END AS outcome,
    coalesce(len(hit_list), 0) AS hit_count,
    coalesce(without_source, 0) AS hits_without_source
FROM hit_lists
LEFT JOIN (SELECT feed, page_id, count(*) - count(source) AS without_source FROM hits GROUP BY ALL) USING (feed, page_id)
