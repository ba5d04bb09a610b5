WITH everything AS {all_arrivals}
SELECT * FROM {gold_monthly_consumption over everything}
