WITH latest AS (
    SELECT passenger_id, model_name, arg_max(probability, score_id) AS p
    FROM logged_scores
    WHERE stage = 'valid' AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
        AND model_name IN ('amber', 'birch', 'cedar', 'dune')
    GROUP BY ALL
)
SELECT passenger_id, max(p) FILTER (model_name = 'amber') AS amber, max(p) FILTER (model_name = 'birch') AS birch,
    max(p) FILTER (model_name = 'cedar') AS cedar, max(p) FILTER (model_name = 'dune') AS dune,
    count(*)::INT AS n_models, sum(p) AS row_sum, avg(p) AS row_mean
FROM latest
GROUP BY passenger_id
