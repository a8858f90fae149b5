SELECT id_kind, identifier, row_number() OVER queue AS queue_no,
       (row_number() OVER queue - 1) // 1600 + 1 AS batch_no, n_items,
       (sum(n_items) OVER queue)::BIGINT AS items_so_far
FROM lookup_worklist
WINDOW queue AS (ORDER BY oldest_created NULLS LAST, id_kind, identifier)
