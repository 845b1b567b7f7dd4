WITH winners AS (
    SELECT * FROM flight_revisions
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
)
SELECT
    row_id, revision_id, if(row_id IN (SELECT row_id FROM flights), 'updated', 'inserted') AS action,
    * EXCLUDE (row_id, revision_id, revised_at)
FROM winners
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM flights WHERE row_id NOT IN (SELECT row_id FROM winners)
