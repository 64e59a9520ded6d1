-- uses: shared_days, shared_versions
SELECT * EXCLUDE (step) FROM shared_versions WHERE step = (SELECT count(*) FROM shared_days)
