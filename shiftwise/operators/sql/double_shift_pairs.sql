cls AS (
  SELECT shift_code, is_office,
         CASE WHEN ws BETWEEN 300 AND 420 THEN 'morning' WHEN ws BETWEEN 421 AND 540 THEN 'office'
              WHEN ws BETWEEN 780 AND 900 THEN 'afternoon' WHEN ws BETWEEN 1260 AND 1380 THEN 'night' END AS c
  FROM norm_shifts
),
styles AS (SELECT * FROM (VALUES (1, 'morning', 'night'), (2, 'morning', 'afternoon'),
                                 (3, 'afternoon', 'night'), (4, 'office', 'night')) t(style, a, b))
SELECT s.style, f.shift_code AS first_code, f.is_office AS first_is_office,
       g.shift_code AS second_code, g.is_office AS second_is_office
FROM styles s JOIN cls f ON f.c = s.a JOIN cls g ON g.c = s.b
