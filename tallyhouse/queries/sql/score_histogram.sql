WITH scores AS (
    SELECT unnest(['all', CASE is_anomaly WHEN true THEN 'anomaly' WHEN false THEN 'normal' END]) AS score_group,
           anomaly_score AS score
    FROM stored_predictions
    WHERE isfinite(anomaly_score)
),
ranges AS (
    SELECT score_group, if(score_group = 'all', 50, 30) AS bins, if(min(score) = max(score), 0.5, 0) AS margin,
           min(score) - margin AS low, max(score) + margin AS high
    FROM scores
    WHERE score_group IS NOT NULL
    GROUP BY score_group
),
counts AS (
    SELECT score_group, least(floor((score - low) / (high - low) * bins), bins - 1)::INT AS bin_no, count(*) AS n
    FROM scores JOIN ranges USING (score_group)
    GROUP BY ALL
)
SELECT score_group, bin_no, low + (high - low) * bin_no / bins AS bin_low,
       low + (high - low) * (bin_no + 1) / bins AS bin_high, coalesce(n, 0) AS score_count
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (score_group, bin_no)
