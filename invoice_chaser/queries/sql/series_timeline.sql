-- uses: clean_ledger, clean_snapshots, series_candidates
-- Per invoice and run: whether the invoice is still followed up, and whether settling has closed it.
-- Every notice is sent until the first closing, so running totals over the candidates find that day.
WITH counted AS (
    SELECT document, run_date, kind
    FROM series_candidates
    WHERE kind LIKE '%reminder'
    QUALIFY row_number() OVER (
        PARTITION BY document, run_date ORDER BY route, email, order_ref, ack, receipt, acceptance, claim
    ) = 1
),
happenings AS (
    SELECT * FROM counted
    UNION SELECT document, run_date, 'terminal' FROM series_candidates WHERE kind NOT LIKE '%reminder'
    UNION SELECT document, run_date, stage FROM clean_snapshots
    WHERE run_date >= DATE '2024-01-15' AND stage = 'settled'
),
opening AS (
    SELECT document, bool_or(closed) AS closed, max(receipt_reminders) AS receipts, max(decision_reminders) AS decisions
    FROM clean_ledger
    GROUP BY document
),
tested AS (
    SELECT
        h.document,
        h.run_date,
        h.kind = 'settled'
            AND (o.document IS NOT NULL OR count(*) FILTER (h.kind <> 'settled') OVER earlier > 0) AS settles,
        coalesce(o.closed, false)
            OR count(*) FILTER (h.kind = 'terminal') OVER earlier > 0
            OR coalesce(o.receipts, 0) + count(*) FILTER (h.kind = 'receipt_reminder') OVER earlier >= 7
            OR coalesce(o.decisions, 0) + count(*) FILTER (h.kind = 'decision_reminder') OVER earlier >= 3 AS ends
    FROM happenings h LEFT JOIN opening o ON o.document = h.document
    WINDOW earlier AS (
        PARTITION BY h.document ORDER BY h.run_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT DISTINCT
    document,
    run_date,
    NOT bool_or(settles OR ends) OVER so_far AS followed,
    bool_or(settles) OVER so_far AS settled
FROM tested
WINDOW so_far AS (PARTITION BY document ORDER BY run_date)
