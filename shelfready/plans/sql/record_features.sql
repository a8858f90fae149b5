SELECT * FROM response_features
QUALIFY row_number() OVER (
    PARTITION BY id_kind, identifier ORDER BY fetched_at DESC, response_id DESC) = 1
