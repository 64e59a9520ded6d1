-- uses: clean_ledger
WITH days AS (
    SELECT
        document, bool_or(closed) AS closed, max(receipt_reminders) AS receipts,
        max(decision_reminders) AS decisions, count(*) AS day_rows
    FROM clean_ledger
    GROUP BY document, updated_at::DATE
),
totals AS (
    SELECT
        document, bool_or(closed) AS closed, sum(receipts)::INTEGER AS receipt_reminders,
        sum(decisions)::INTEGER AS decision_reminders, sum(day_rows)::BIGINT AS source_rows
    FROM days
    GROUP BY document
),
latest AS (
    SELECT * EXCLUDE (closed, receipt_reminders, decision_reminders)
    FROM clean_ledger
    QUALIFY row_number() OVER (
        PARTITION BY document ORDER BY updated_at DESC, route, email, order_ref, ack, receipt, acceptance, claim
    ) = 1
)
SELECT * FROM latest JOIN totals USING (document)
