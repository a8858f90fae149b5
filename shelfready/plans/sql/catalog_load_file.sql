WITH to_encode AS (
    SELECT *, [{tag: '001', value: oclcnum}, {tag: '008', value: f008}] AS controlfields
    FROM copy_overlay
)
SELECT * FROM ${exchange_records}
