-- Users of each first week that are active in the weeks after it.
WITH weeks AS (
  SELECT DISTINCT user_id, date_trunc('week', timezone('UTC', event_ts))::DATE AS week
  FROM engagement_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users, count(*) AS users,
       count(*)::DOUBLE / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
