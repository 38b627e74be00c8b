SELECT CASE grouping(c.provider, c.model) WHEN 0 THEN 'model' WHEN 1 THEN 'provider' ELSE 'total' END AS level,
    coalesce(c.provider, '') AS provider, coalesce(c.model, '') AS model,
    count(*) AS calls, count(c.total_tokens) AS counted_calls,
    sum(c.prompt_tokens)::BIGINT AS prompt_tokens,
    sum(c.completion_tokens)::BIGINT AS completion_tokens,
    sum(c.total_tokens)::BIGINT AS total_tokens,
    avg(processing_time) AS mean_seconds,
    sum(c.total_tokens) FILTER (processing_time > 0)
        / sum(processing_time) FILTER (processing_time > 0 AND c.total_tokens IS NOT NULL) AS tokens_per_second
FROM (SELECT DISTINCT ON (call_id) * FROM model_calls) c
GROUP BY ROLLUP (c.provider, c.model)
