-- uses: retracted_items, shared_standings, standing_queue
WITH corrected AS (
    WITH notice_queue AS (SELECT * FROM standing_queue)
    SELECT * FROM ({shared_standings})
)
SELECT
    document,
    coalesce(retracted, 0) AS retracted_items,
    coalesce(b.receipts, 0) AS receipts_before,
    coalesce(a.receipts, 0) AS receipts_after,
    coalesce(b.decisions, 0) AS decisions_before,
    coalesce(a.decisions, 0) AS decisions_after,
    coalesce(b.closed, false) AS closed_before,
    coalesce(a.closed, false) AS closed_after,
    list_min(list_filter(a.run_days, lambda day: NOT list_contains(coalesce(b.run_days, []), day))) AS resumed_on
FROM shared_standings b
FULL JOIN corrected a USING (document)
LEFT JOIN (SELECT document, count(*) AS retracted FROM retracted_items GROUP BY document) USING (document)
