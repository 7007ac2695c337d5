WITH staged AS {{staging_table}}
SELECT * FROM {{monthly_figures}}
