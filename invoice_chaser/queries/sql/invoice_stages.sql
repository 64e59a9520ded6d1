-- uses: clean_snapshots
SELECT run_date, credit, ack, receipt, acceptance, claim, stage, count(*) AS snapshot_rows
FROM clean_snapshots
GROUP BY ALL
