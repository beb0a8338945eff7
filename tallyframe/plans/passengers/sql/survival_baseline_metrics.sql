WITH confusion AS (
    SELECT count(*) AS n,
           count(*) FILTER (survived = '1' AND sex = 'female') AS true_yes,
           count(*) FILTER (survived = '0' AND sex IS DISTINCT FROM 'female') AS true_no,
           count(*) FILTER (survived = '1') AS survivors,
           n - true_yes - true_no AS wrong
    FROM passengers WHERE survived IN ('0', '1')
)
SELECT n AS scored_rows, (n - wrong) / nullif(n, 0) AS accuracy, wrong / nullif(n, 0) AS error,
       (survivors * (2 * true_yes / greatest(2 * true_yes + wrong, 1))
        + (n - survivors) * (2 * true_no / greatest(2 * true_no + wrong, 1))) / nullif(n, 0) AS weighted_f1
FROM confusion
