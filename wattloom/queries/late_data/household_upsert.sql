WITH winners AS (
    SELECT * FROM household_updates
    WHERE household_id <> ''
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY updated_at DESC, update_id DESC) = 1
), typed_winners AS (
    WITH household_info AS (SELECT * FROM winners) SELECT * FROM {typed_households}
)
SELECT typed_winners.*,
    CASE WHEN household_id IN (SELECT household_id FROM household_info) THEN 'UPDATED' ELSE 'INSERTED' END AS action,
    updated_at
FROM typed_winners JOIN winners USING (household_id)
UNION ALL
SELECT *, 'KEPT', NULL FROM {typed_households} ANTI JOIN winners USING (household_id)
