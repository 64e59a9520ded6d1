-- uses: daily_states, snapshot_days
WITH earlier AS (
    SELECT s.* REPLACE (d.next_day AS run_date)
    FROM daily_states s JOIN snapshot_days d ON d.run_date = s.run_date
    WHERE d.next_day IS NOT NULL
),
later AS (
    SELECT * FROM daily_states WHERE run_date > (SELECT min(run_date) FROM snapshot_days)
)
SELECT
    coalesce(n.run_date, o.run_date) AS run_date,
    coalesce(n.document, o.document) AS document,
    CASE WHEN o.document IS NULL THEN 'added' WHEN n.document IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(
        ',',
        CASE WHEN o.ack IS DISTINCT FROM n.ack THEN 'ack' END,
        CASE WHEN o.receipt IS DISTINCT FROM n.receipt THEN 'receipt' END,
        CASE WHEN o.acceptance IS DISTINCT FROM n.acceptance THEN 'acceptance' END,
        CASE WHEN o.claim IS DISTINCT FROM n.claim THEN 'claim' END,
        CASE WHEN o.order_ref IS DISTINCT FROM n.order_ref THEN 'order_ref' END,
        CASE WHEN o.payment_form IS DISTINCT FROM n.payment_form THEN 'payment_form' END,
        CASE WHEN o.supplier_id IS DISTINCT FROM n.supplier_id THEN 'supplier_id' END
    ) END AS changed_columns,
    o.stage AS old_stage,
    n.stage AS new_stage
FROM earlier o FULL JOIN later n ON n.run_date = o.run_date AND n.document = o.document
WHERE changed_columns IS DISTINCT FROM ''
