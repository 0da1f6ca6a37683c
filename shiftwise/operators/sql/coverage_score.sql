c0 AS (
  SELECT x.*, s.ws, s.we, s.bs, s.be, s.std_min, s.is_night, s.we - s.ws - (s.be - s.bs) AS std,
         CAST(date_diff('minute', CAST(work_date AS TIMESTAMP), in_ts) AS INTEGER) AS im,
         CAST(date_diff('minute', CAST(work_date AS TIMESTAMP), out_ts) AS INTEGER) AS om,
         CASE WHEN second(out_ts) >= 30 THEN 1 ELSE 0 END AS up
  FROM match_candidates x JOIN norm_shifts s USING (shift_code, is_office)
),
c1 AS (
  SELECT *, coalesce(ws - im, 480) AS a, coalesce(om - we, 480) AS b,
         least(greatest(im, ws), we) AS i0, least(greatest(om + up, ws), we) AS o0 FROM c0
),
c2 AS (
  SELECT *, CASE WHEN i0 BETWEEN bs AND be THEN be ELSE i0 END AS i, CASE WHEN o0 >= bs AND o0 < be THEN bs ELSE o0 END AS o
  FROM c1
),
c3 AS (
  SELECT *, CASE WHEN im IS NULL OR om IS NULL THEN NULL
                 ELSE trunc((o - i - CASE WHEN i < bs AND o > be THEN be - bs ELSE 0 END)
                            * CASE WHEN std > 0 THEN std_min ELSE 1 END / CASE WHEN std > 0 THEN std ELSE 1 END) END AS w,
         trunc(trunc(CASE WHEN a > 0 THEN 591.0074141 - 91.18357565 * ln(a) ELSE 500.1747978 * pow(1.05572192, a) END)
               + CASE WHEN b > 0 THEN 400 - 70 * ln(b) ELSE 400 * pow(1.05572192, b) END) AS s0
  FROM c2
),
s1 AS (SELECT *, s0 - CASE WHEN std > 600 AND im IS NOT NULL THEN 50 * trunc(a / 30) ELSE 0 END
                    - CASE WHEN std > 600 AND om IS NOT NULL THEN 50 * trunc(b / 30) ELSE 0 END AS x1 FROM c3),
s2 AS (SELECT *, x1 - CASE WHEN is_office AND im IS NOT NULL AND a > 30 THEN trunc(50 * a / 30) ELSE 0 END
                    + CASE WHEN b > 0 AND om - im < 660 AND a BETWEEN 0 AND 11 THEN 200
                           WHEN b > 0 AND om - im < 660 AND a BETWEEN 12 AND 20 THEN 100 ELSE 0 END
                    + coalesce(w, 0) + CASE WHEN w >= std THEN 270 ELSE 0 END - abs(a) - abs(b) AS x2 FROM s1),
s3 AS (SELECT *, x2 - CASE WHEN std >= 720 AND w < std - 15 THEN std ELSE 0 END AS x3 FROM s2),
s4 AS (SELECT *, CASE WHEN is_night AND im IS NOT NULL AND om IS NOT NULL AND b BETWEEN 1 AND 10
                           AND (a < 60 OR (we - ws < 500 AND a < 270))
                      THEN trunc(x3 + 591.0074141 - 91.18357565 * ln(b)) ELSE x3 END AS x4 FROM s3),
s5 AS (SELECT *, x4 + CASE WHEN is_night AND b = 0 AND a BETWEEN -5 AND 10 THEN trunc(x4 / 2) ELSE 0 END AS x5 FROM s4),
s6 AS (SELECT *, x5 - CASE WHEN w > 500 AND abs(a) > 45 AND abs(b) > 45 THEN w ELSE 0 END AS x6 FROM s5)
SELECT employee_id, work_date, shift_code, is_office,
       CAST(CASE WHEN is_night AND om IS NULL THEN CASE WHEN x6 > 400 THEN 400 ELSE x6 - 300 END ELSE x6 END AS INTEGER) AS score
FROM s6
