-- uses: historical_value_at_risk
WITH rated AS (
    SELECT *, avg(breach::INT) OVER (PARTITION BY symbol) AS rate FROM historical_value_at_risk
)
SELECT symbol, count(*) AS days, count(*) FILTER (breach) AS breaches, rate AS breach_rate,
    2 * sum(ln(if(breach, rate / 0.05, (1 - rate) / 0.95))) AS likelihood_ratio,
    CASE WHEN likelihood_ratio <= 3.841 THEN 'consistent'
        WHEN rate > 0.05 THEN 'understated' ELSE 'overstated' END AS finding
FROM rated GROUP BY symbol, rate
