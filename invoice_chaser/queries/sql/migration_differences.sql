-- uses: build_worklist, worklist_literal_rejoin
WITH literal AS (SELECT document, route, email FROM worklist_literal_rejoin),
usual AS (SELECT document, route, email FROM build_worklist)
SELECT *, true AS added FROM (SELECT * FROM usual EXCEPT SELECT * FROM literal)
UNION ALL
SELECT *, false FROM (SELECT * FROM literal EXCEPT SELECT * FROM usual)
