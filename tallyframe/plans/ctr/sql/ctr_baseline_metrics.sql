WITH scored AS (
    SELECT source_file, ctr,
           coalesce(avg(ctr) FILTER (source_file = 'train') OVER (PARTITION BY has_video, is_cpc),
                    avg(ctr) FILTER (source_file = 'train') OVER ()) AS prediction
    FROM ctr_examples WHERE isfinite(ctr)
)
SELECT source_file, count(*) AS scored_rows,
       sqrt(avg((ctr - prediction) ** 2)) AS rmse,
       CASE WHEN count(DISTINCT ctr) > 1 THEN 1 - avg((ctr - prediction) ** 2) / var_pop(ctr) END AS r2
FROM scored
GROUP BY source_file
