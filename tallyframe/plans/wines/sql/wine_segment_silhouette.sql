WITH measured AS (
    SELECT sample_id, customer_segment,
           [alcohol, acidity, ash, alkalinity, magnesium, phenols, flavonoids, sulphates, tannins, colour, hue,
            sugar, proline] AS measures
    FROM wines
    WHERE customer_segment IS NOT NULL AND len([x FOR x IN measures IF isfinite(x)]) = 13
), cells AS (
    SELECT sample_id, customer_segment, unnest(range(13)) AS measure, unnest(measures) AS x FROM measured
), sums AS (
    SELECT customer_segment AS target, measure, count(*) AS n, sum(x) AS total, sum(x * x) AS squares
    FROM cells GROUP BY ALL
), distances AS (
    -- The sum of (x - y)^2 over a segment's values y, multiplied out.
    SELECT sample_id, customer_segment, target, n, sum(n * x * x - 2 * x * total + squares) AS summed
    FROM cells JOIN sums USING (measure) GROUP BY ALL
), scores AS (
    SELECT customer_segment,
           min(summed / nullif(n - 1, 0)) FILTER (target = customer_segment) AS a,
           min(summed / n) FILTER (target <> customer_segment) AS b,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS score
    FROM distances GROUP BY sample_id, customer_segment
)
SELECT customer_segment, count(*) AS wine_count, avg(score) AS segment_silhouette,
       (SELECT avg(score) FROM scores) AS silhouette
FROM scores
GROUP BY customer_segment
