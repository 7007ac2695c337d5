WITH "export" AS {{merge_stay_updates}}
SELECT * FROM {{staged_export}}
