-- uses: labelled_moments
WITH judged AS (
    SELECT CAST(level AS INT) AS threshold_percent, is_positive, CAST(score AS DOUBLE) > level / 100 AS alerts
    FROM range(0, 101, 5) levels(level) LEFT JOIN labelled_moments ON true
)
SELECT threshold_percent,
    count(*) FILTER (is_positive AND alerts) AS true_pos, count(*) FILTER (NOT is_positive AND alerts) AS false_pos,
    count(*) FILTER (is_positive AND NOT alerts) AS false_neg,
    count(*) FILTER (NOT is_positive AND NOT alerts) AS true_neg,
    true_pos / nullif(true_pos + false_neg, 0) AS sensitivity, true_neg / nullif(true_neg + false_pos, 0) AS specificity
FROM judged
GROUP BY threshold_percent
