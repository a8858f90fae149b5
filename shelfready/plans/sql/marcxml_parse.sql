SELECT response_id, leader, controlfields, datafields
FROM response_records
WHERE outcome = 'record'
