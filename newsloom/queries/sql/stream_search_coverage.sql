SELECT country, topic, month_start, count(*) AS n_responses,
       count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
       coalesce(sum(len(articles)), 0)::BIGINT AS n_articles, max(fetched_at) AS last_fetched_at
FROM ${search_pages}
GROUP BY ALL
