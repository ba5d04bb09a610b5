WITH everything AS {all_arrivals}
SELECT * FROM {silver_clean over everything}
