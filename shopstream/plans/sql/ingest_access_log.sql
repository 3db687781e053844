-- Log lines split on single spaces; parsed when 7+ fields and field 3 is a real dd/MM/yyyy:HH:mm:ss.
WITH s AS (
    SELECT line_no, line, string_split(line, ' ') AS f FROM access_log
), p AS (
    SELECT line_no, line, f,
           CASE WHEN len(f) >= 7 THEN try_strptime(trim(f[4], ' ' || chr(9)), '%d/%m/%Y:%H:%M:%S') END AS t
    FROM s
)
SELECT line_no,
       CASE WHEN t IS NOT NULL THEN trim(f[1], ' ' || chr(9)) END AS ip,
       CASE WHEN t IS NOT NULL THEN trim(f[2], ' ' || chr(9)) END AS user_id,
       t AS ts,
       CASE WHEN t IS NOT NULL THEN trim(f[6], ' ' || chr(9)) END AS method,
       CASE WHEN t IS NOT NULL THEN trim(f[7], ' ' || chr(9)) END AS url,
       CASE WHEN t IS NULL THEN line END AS rejected
FROM p
