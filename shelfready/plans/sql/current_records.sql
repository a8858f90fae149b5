-- The newest response of each key, where it has a record.
SELECT t.*, guess_general
FROM record_traits t
SEMI JOIN record_features USING (response_id)
JOIN member_verdicts USING (response_id)
