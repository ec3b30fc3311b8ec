-- uses: labelled_moments
WITH tried AS (
    SELECT subject_id, threshold, count(*) FILTER (is_positive) AS n_positive,
        count(*) FILTER (NOT is_positive) AS n_negative,
        count(*) FILTER (is_positive AND score > threshold) AS true_pos,
        count(*) FILTER (NOT is_positive AND score <= threshold) AS true_neg
    FROM labelled_moments JOIN (SELECT DISTINCT subject_id, score AS threshold FROM labelled_moments) USING (subject_id)
    GROUP BY subject_id, threshold
)
SELECT subject_id, n_positive, n_negative, threshold, true_pos / n_positive AS sensitivity,
    true_neg / n_negative AS specificity
FROM tried
WHERE n_positive > 0 AND n_negative > 0
QUALIFY row_number() OVER (
    PARTITION BY subject_id ORDER BY true_pos * n_negative + true_neg * n_positive DESC, threshold DESC) = 1
