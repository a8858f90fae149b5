SELECT * FROM response_features JOIN member_verdicts USING (response_id)
