WITH everything AS {all_arrivals},
at_close AS (SELECT * FROM everything WHERE ingestion_time < TIMESTAMP '2024-02-01 12:00:00'),
compared AS (
    SELECT household_id, month,
        coalesce(billed.total_kwh_monthly, 0) AS billed_kwh, coalesce(now.total_kwh_monthly, 0) AS current_kwh,
        round((current_kwh - billed_kwh)::DECIMAL(38, 9), 3)::DOUBLE AS adjustment_kwh
    FROM {gold_monthly_consumption over at_close} AS billed
    FULL JOIN {gold_monthly_consumption over everything} AS now USING (household_id, month)
)
SELECT * FROM compared WHERE month = '2024-01' AND adjustment_kwh <> 0
