SELECT * FROM waiting_bibs b
JOIN current_records r ON r.id_kind = 'isbn' AND r.identifier = b.isbn
