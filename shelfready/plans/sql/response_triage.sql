SELECT response_id, id_kind, identifier, fetched_at, outcome FROM response_records
