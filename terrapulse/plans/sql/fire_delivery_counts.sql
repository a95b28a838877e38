-- Per fire delivery: lines, rejected, outside the box, repeats and new keys loaded.
SELECT delivery, min(landed_at) AS landed_at, count(*) AS lines,
  count(*) FILTER (WHERE NOT valid) AS rejected,
  count(*) FILTER (WHERE valid AND NOT in_box) AS outside_box,
  count(*) FILTER (WHERE in_box AND copy_no > 1) AS repeats,
  count(*) FILTER (WHERE in_box AND copy_no = 1) AS loaded
FROM (
  SELECT *, CASE WHEN in_box THEN row_number() OVER (
              PARTITION BY in_box, latitude, longitude, acq_date, acq_time
              ORDER BY landed_at, delivery, line_no) END AS copy_no
  FROM validated_fire_lines
) GROUP BY delivery
