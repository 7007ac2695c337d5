-- The relation "coats" with the family of its column "color".
WITH patterns (priority, pattern, coat_family) AS (VALUES
    (1, 'brindle', 'Brindle'), (2, 'tortie|torbie', 'Tricolor'), (3, 'lynx', 'Gray / Blue'),
    (4, 'seal point', 'Brown'), (5, 'flame point', 'Cream / Yellow'), (6, 'lilac point', 'Gray / Blue'),
    (7, 'point', 'Cream / Yellow'), (8, 'sable|agouti', 'Brown'), (9, 'tricolor|calico', 'Tricolor')
), words (pattern, coat_family) AS (VALUES
    ('blk|black', 'Black'), ('wht|white', 'White'), ('brn|brown|chocolate|liver', 'Brown'), ('tan|fawn|buff', 'Tan'),
    ('gray|grey|blue|silver', 'Gray / Blue'), ('red|orange|apricot', 'Orange / Red'),
    ('cream|yellow|gold|golden', 'Cream / Yellow'), ('tri', 'Tricolor')
), folded AS (
    SELECT *, regexp_replace(lower(color), '[\t-\r\x{85}\p{Z}]+', ' ', 'g') AS body FROM coats
)
SELECT * EXCLUDE (body), if(color IS NULL, 'Unknown', coalesce(
    (SELECT arg_min(coat_family, priority) FROM patterns WHERE regexp_matches(body, pattern)),
    (SELECT if(count(DISTINCT coat_family) >= 3, 'Tricolor', arg_min(coat_family, place))
        FROM unnest(regexp_split_to_array(body, '[/&, ]')) WITH ORDINALITY AS tokens (token, place)
        JOIN words ON regexp_full_match(token, pattern)),
    'Other')) AS color_primary
FROM folded
