-- uses: bars
WITH entries AS (
    SELECT date, 'gainers' AS board, symbol, daily_return AS score FROM bars WHERE daily_return > 0
    UNION ALL SELECT date, 'losers', symbol, daily_return FROM bars WHERE daily_return < 0
    UNION ALL SELECT date, 'most_traded', symbol, close_price * total_volume FROM bars
)
SELECT date, board, (row_number() OVER (PARTITION BY date, board
    ORDER BY if(board = 'losers', score, -score), symbol))::INT AS place, symbol, score
FROM entries QUALIFY place <= 10
