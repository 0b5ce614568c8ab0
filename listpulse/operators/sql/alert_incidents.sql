-- A firing belongs to the incident with as many evaluated instants without a firing before it.
WITH F AS (
  SELECT 'alert_exporter_down' AS alert, * FROM (
    WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history)
    SELECT snapshot_ts, metric, series, value FROM H WHERE metric = 'exporter_up' AND value = 0)
  UNION ALL
  SELECT 'alert_lists_emergency' AS alert, * FROM (
    WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history)
    SELECT snapshot_ts, metric, series, value FROM H WHERE metric = 'lists_emergency_total' AND value > 0)
  UNION ALL
  SELECT 'alert_held_requests_growth' AS alert, * FROM (
    WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
    I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1),
    S AS (SELECT DISTINCT metric, series FROM H WHERE metric = 'pending_requests_total' AND contains(series, 'type="held_message"')),
    V AS (SELECT snapshot_ts, metric, series, max(value) AS v FROM H WHERE metric = 'pending_requests_total' AND contains(series, 'type="held_message"') GROUP BY ALL),
    G AS (SELECT I.snapshot_ts, S.metric, S.series, coalesce(V.v, 0.0) AS value
          FROM S CROSS JOIN I
          LEFT JOIN V ON V.snapshot_ts = I.snapshot_ts AND V.metric = S.metric AND V.series = S.series),
    L AS (SELECT *, lag(value, 1) OVER w AS l1, lag(value, 2) OVER w AS l2
          FROM G WINDOW w AS (PARTITION BY metric, series ORDER BY snapshot_ts))
    SELECT snapshot_ts, metric, series, value FROM L
    WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND value > l1 AND l1 > l2)
  UNION ALL
  SELECT 'alert_expired_tokens_growth' AS alert, * FROM (
    WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
    I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1),
    S AS (SELECT DISTINCT metric, series FROM H WHERE metric = 'pending_tokens_expired_total'),
    V AS (SELECT snapshot_ts, metric, series, max(value) AS v FROM H WHERE metric = 'pending_tokens_expired_total' GROUP BY ALL),
    G AS (SELECT I.snapshot_ts, S.metric, S.series, coalesce(V.v, 0.0) AS value
          FROM S CROSS JOIN I
          LEFT JOIN V ON V.snapshot_ts = I.snapshot_ts AND V.metric = S.metric AND V.series = S.series),
    L AS (SELECT *, lag(value, 1) OVER w AS l1, lag(value, 2) OVER w AS l2
          FROM G WINDOW w AS (PARTITION BY metric, series ORDER BY snapshot_ts))
    SELECT snapshot_ts, metric, series, value FROM L
    WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND value > l1 AND l1 > l2)
  UNION ALL
  SELECT 'alert_workflow_states_growth' AS alert, * FROM (
    WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
    I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1),
    S AS (SELECT DISTINCT metric, series FROM H WHERE metric = 'workflow_states_total'),
    V AS (SELECT snapshot_ts, metric, series, max(value) AS v FROM H WHERE metric = 'workflow_states_total' GROUP BY ALL),
    G AS (SELECT I.snapshot_ts, S.metric, S.series, coalesce(V.v, 0.0) AS value
          FROM S CROSS JOIN I
          LEFT JOIN V ON V.snapshot_ts = I.snapshot_ts AND V.metric = S.metric AND V.series = S.series),
    L AS (SELECT *, lag(value, 1) OVER w AS l1, lag(value, 2) OVER w AS l2
          FROM G WINDOW w AS (PARTITION BY metric, series ORDER BY snapshot_ts))
    SELECT snapshot_ts, metric, series, value FROM L
    WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND value > l1 AND l1 > l2)
  UNION ALL
  SELECT 'alert_bounce_spike' AS alert, * FROM (
    WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
    I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1),
    S AS (SELECT DISTINCT metric, series FROM H WHERE metric = 'bouncing_members_total'),
    V AS (SELECT snapshot_ts, metric, series, max(value) AS v FROM H WHERE metric = 'bouncing_members_total' GROUP BY ALL),
    G AS (SELECT I.snapshot_ts, S.metric, S.series, coalesce(V.v, 0.0) AS value
          FROM S CROSS JOIN I
          LEFT JOIN V ON V.snapshot_ts = I.snapshot_ts AND V.metric = S.metric AND V.series = S.series),
    L AS (SELECT *, count(value) OVER w AS n_prev, sum(value) OVER w AS sum_prev
          FROM G WINDOW w AS (PARTITION BY metric, series ORDER BY snapshot_ts
                              ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
    SELECT snapshot_ts, metric, series, value FROM L
    WHERE n_prev = 5 AND value > 2.0 * (sum_prev / 5.0))
),
E AS (
  SELECT DISTINCT 'alert_exporter_down' AS alert, snapshot_ts AS t FROM scrape_history WHERE metric = 'exporter_up'
  UNION ALL
  SELECT DISTINCT 'alert_lists_emergency' AS alert, snapshot_ts AS t FROM scrape_history WHERE metric = 'lists_emergency_total'
  UNION ALL
  SELECT DISTINCT 'alert_held_requests_growth' AS alert, snapshot_ts AS t FROM scrape_history WHERE metric = 'exporter_up' AND value = 1
  UNION ALL
  SELECT DISTINCT 'alert_expired_tokens_growth' AS alert, snapshot_ts AS t FROM scrape_history WHERE metric = 'exporter_up' AND value = 1
  UNION ALL
  SELECT DISTINCT 'alert_workflow_states_growth' AS alert, snapshot_ts AS t FROM scrape_history WHERE metric = 'exporter_up' AND value = 1
  UNION ALL
  SELECT DISTINCT 'alert_bounce_spike' AS alert, snapshot_ts AS t FROM scrape_history WHERE metric = 'exporter_up' AND value = 1
),
K AS (SELECT alert, metric, series, snapshot_ts, max(value) AS value FROM F GROUP BY ALL),
Q AS (SELECT K.*,
        (SELECT count(*) FROM E WHERE E.alert = K.alert AND E.t < K.snapshot_ts)
        - (SELECT count(*) FROM K b WHERE b.alert = K.alert AND b.metric = K.metric AND b.series = K.series
           AND b.snapshot_ts < K.snapshot_ts) AS quiet_before
      FROM K)
SELECT alert, metric, series, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, count(*) AS n_firing, max(value) AS peak,
       max(snapshot_ts) >= (SELECT max(t) FROM E WHERE E.alert = Q.alert) AS ongoing
FROM Q GROUP BY alert, metric, series, quiet_before
