SELECT * FROM {{merge_stay_updates}}
