WITH "export" AS (SELECT * FROM shelter_stays)
SELECT * FROM {{staged_export}}
