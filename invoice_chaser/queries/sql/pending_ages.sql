-- uses: clean_snapshots
-- All ages, in ascending order, whose quantiles approx_pending_age_quantiles estimates.
SELECT run_date, stage, list_sort(list(epoch(inserted_at - (document_date + document_time::TIME)) / 3600)) AS hours
FROM clean_snapshots
WHERE credit AND pending AND document_date IS NOT NULL
    AND regexp_full_match(document_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY run_date, stage
