-- First-production year of each well as text; null unless the text begins
-- with a valid year/month/day date written with slashes.
SELECT PROPNUM, FIRST_PROD,
       strftime(try_strptime(nullif(regexp_extract(FIRST_PROD, '^(\d{4}/\d{1,2}/\d{1,2})', 1), ''), '%Y/%m/%d'), '%Y') AS VINTAGE
FROM prop
