WITH cells AS (
    SELECT unnest(['sum', 'mean']) AS statistic, (isodow(tx_time) - 1)::INT AS day_of_week,
           dayname(tx_time) AS day_name, strftime(tx_time, 'h%H') AS hour,
           unnest([sum(amount)::DOUBLE, avg(amount)]) AS value
    FROM ${usable_rows}
    GROUP BY 2, 3, 4
)
SELECT statistic, day_of_week, day_name, coalesce(COLUMNS('h\d\d'), 0)
FROM (
    PIVOT cells ON hour IN (
        'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
        'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
    ) USING sum(value)
)
