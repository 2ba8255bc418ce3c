WITH RECURSIVE moments AS (
    SELECT DISTINCT server_name, job_id, job_failure_time AS t FROM failures
), weights AS (
    SELECT b.job_id, a.job_id AS culprit, count(DISTINCT b.t) AS weight
    FROM moments b JOIN moments a USING (server_name)
    WHERE a.job_id <> b.job_id AND a.t < b.t AND a.t >= b.t - INTERVAL 600 SECOND
    GROUP BY ALL
), shares AS (
    SELECT job_id, culprit, weight / sum(weight) OVER (PARTITION BY job_id) AS share FROM weights
    -- Handing nothing to itself keeps a job that nobody blames in every iteration.
    UNION ALL
    SELECT DISTINCT job_id, job_id, 0 FROM failures
), scores AS (
    SELECT DISTINCT 0 AS iteration, job_id, 1::DOUBLE AS score FROM failures
    UNION ALL
    SELECT iteration + 1, culprit, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (job_id)
    WHERE iteration < 10
    GROUP BY iteration, culprit
)
SELECT job_id, score,
    (SELECT count(*) FROM weights w WHERE w.culprit = scores.job_id) AS blamed_by,
    (SELECT count(*) FROM weights w WHERE w.job_id = scores.job_id) AS blames
FROM scores
WHERE iteration = 10
