WITH cells AS (
    SELECT ad_id, unnest(range(6)) AS place,
           unnest([target_audience_count, has_video, is_cpm, is_cpc, ad_cost, day_count]::DOUBLE[]) AS value
    FROM ctr_examples
    WHERE isfinite(ad_cost + target_audience_count + has_video + is_cpm + is_cpc + day_count)
), coded AS (
    SELECT ad_id, place,
           count(DISTINCT value) OVER (PARTITION BY place) <= 2 AS categorical,
           if(categorical, dense_rank() OVER (PARTITION BY place ORDER BY value <> 0, value) - 1, value) AS code
    FROM cells
)
SELECT ad_id, v[1] AS f0, v[2] AS f1, v[3] AS f2, v[4] AS f3, v[5] AS f4, v[6] AS f5, categorical_positions
FROM (
    SELECT ad_id, list(code ORDER BY place) AS v,
           coalesce(string_agg(place, ',' ORDER BY place) FILTER (categorical), '') AS categorical_positions
    FROM coded GROUP BY ad_id
)
