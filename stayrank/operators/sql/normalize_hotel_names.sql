-- Folded names of hotels and listings.
WITH named AS (
    SELECT 'hotel' AS source, id, name FROM roothotel_info
    UNION ALL SELECT 'listing', id, name FROM hotel_mapping),
folded AS (
    SELECT source, id, name,
           replace(replace(replace(replace(lower(strip_accents(name)), 'khach san', 'hotel'),
               'khu nghi duong', 'resort'), 'can ho', 'apartment'), 'can ho cao cap', 'residence') AS s
    FROM named),
tail AS (SELECT source, id, name, string_split(s, ', ')[-1] AS s FROM folded)
SELECT source, id, name,
       trim(CASE WHEN contains(s, '(') THEN
                CASE WHEN contains(string_split(s, '(')[-1], ')')
                     THEN regexp_extract(string_split(s, '(')[-1], '(?s)^(.*)\)', 1) ELSE '' END
            ELSE s END) AS norm_name
FROM tail
