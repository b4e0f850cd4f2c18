SELECT arrival_no, shipment_id, landed_at AS changed_at, from_status, to_status FROM status_moves
