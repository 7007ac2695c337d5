WITH coats AS (SELECT color, count(*) AS stays FROM {{staging_table}} GROUP BY 1)
SELECT color, color_primary, stays FROM {{color_groups}}
