-- uses: series_candidates, series_timeline
-- The notices that the runs from 2024-01-15 on really send.
SELECT c.* FROM series_candidates c JOIN series_timeline t USING (document, run_date) WHERE t.followed
