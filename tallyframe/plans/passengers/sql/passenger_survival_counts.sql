SELECT survived, count(*) AS passengers
FROM passengers
GROUP BY survived
