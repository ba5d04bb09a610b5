WITH everything AS {all_arrivals}
SELECT * FROM {gold_daily_consumption over everything} WHERE date BETWEEN '2024-02-01' AND '2024-02-29'
UNION ALL
SELECT * FROM {gold_daily_consumption} WHERE date NOT BETWEEN '2024-02-01' AND '2024-02-29'
