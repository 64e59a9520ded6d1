-- uses: queue_items
SELECT item_id, run_date, document, order_ref, route, warehouse, email, coalesce(kind, 'skipped') AS outcome, deliveries
FROM queue_items
