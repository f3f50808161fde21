-- Per run: requests, retries, kept pages, records and whether paging ended properly.
WITH req AS (SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE http_status <> 200) AS retried,
                    min(requested_at) AS first_at, max(requested_at) AS last_at FROM api_pages GROUP BY run_id),
kept AS (SELECT run_id, page_no, coalesce(json_array_length(body, '$.data'), 0) AS n FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY requested_at DESC, page_id DESC) AS rn
          FROM api_pages WHERE http_status = 200) WHERE rn = 1)),
per AS (SELECT run_id, count(*) AS pages, max(page_no) AS last_page, sum(n) AS records,
               arg_max(n, page_no) AS last_n, min(page_no) AS first_page FROM kept GROUP BY run_id)
SELECT req.run_id, requests, retried, coalesce(pages, 0)::BIGINT AS pages, last_page,
       coalesce(records, 0)::BIGINT AS records,
       coalesce(first_page = 1 AND pages = last_page AND last_n < 1000, FALSE) AS complete,
       first_at, last_at
FROM req LEFT JOIN per ON req.run_id = per.run_id
