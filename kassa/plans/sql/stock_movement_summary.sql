WITH {shop}
SELECT product_id, upper(trim(reason)) AS reason,
    CAST(count(*) AS BIGINT) AS movements,
    CAST(coalesce(sum(change_amount) FILTER (WHERE change_amount > 0), 0) AS BIGINT) AS units_in,
    CAST(coalesce(sum(-change_amount) FILTER (WHERE change_amount < 0), 0) AS BIGINT) AS units_out,
    CAST(coalesce(sum(change_amount), 0) AS BIGINT) AS net
FROM g_dist
GROUP BY product_id, upper(trim(reason))
