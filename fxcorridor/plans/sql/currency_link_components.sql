-- Connected components of currencies linked by successful payments.
WITH RECURSIVE paid AS (
  SELECT s_fx, r_fx FROM payments WHERE status = 'Success'
),
nodes AS (
  SELECT s_fx AS ccy FROM paid WHERE s_fx IS NOT NULL
  UNION SELECT r_fx FROM paid WHERE r_fx IS NOT NULL
),
edges AS (
  SELECT s_fx AS a, r_fx AS b FROM paid WHERE s_fx IS NOT NULL AND r_fx IS NOT NULL
  UNION SELECT r_fx, s_fx FROM paid WHERE s_fx IS NOT NULL AND r_fx IS NOT NULL
  UNION SELECT ccy, ccy FROM nodes
),
reach(src, dst) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.src, e.b FROM reach r JOIN edges e ON r.dst = e.a
),
comp AS (SELECT src AS ccy, min(dst) AS component FROM reach GROUP BY 1)
SELECT ccy, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
