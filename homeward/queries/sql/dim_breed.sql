SELECT row_number() OVER (ORDER BY breed) AS breed_key, breed
FROM {{staging_table}}
WHERE breed IS NOT NULL
GROUP BY breed
