-- uses: daily_states, snapshot_days
WITH backlog AS (
    SELECT document, run_date FROM daily_states WHERE credit AND pending
),
arrivals AS (
    SELECT d.run_date, count(b.document) AS closing, count(b.document) - count(p.document) AS entered
    FROM snapshot_days d
    LEFT JOIN backlog b ON b.run_date = d.run_date
    LEFT JOIN backlog p ON p.run_date = d.previous_day AND p.document = b.document
    GROUP BY d.run_date
),
departures AS (
    SELECT
        d.run_date,
        count(p.document) AS opening,
        count(*) FILTER (s.stage = 'settled') AS settled,
        count(*) FILTER (s.stage = 'error') AS failed,
        count(p.document) - count(s.document) AS vanished,
        count(*) FILTER (s.stage = 'other' OR (s.pending AND NOT s.credit)) AS other_exits
    FROM snapshot_days d
    LEFT JOIN backlog p ON p.run_date = d.previous_day
    LEFT JOIN daily_states s ON s.run_date = d.run_date AND s.document = p.document
    GROUP BY d.run_date
)
SELECT run_date, opening, entered, settled, failed, vanished, other_exits, closing
FROM arrivals JOIN departures USING (run_date)
