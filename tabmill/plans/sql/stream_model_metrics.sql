SELECT model_name, stage,
    count(*) FILTER (probability > 0.5 AND survived = 1) AS true_pos,
    count(*) FILTER (probability > 0.5 AND survived = 0) AS false_pos,
    count(*) FILTER (probability <= 0.5 AND survived = 0) AS true_neg,
    count(*) FILTER (probability <= 0.5 AND survived = 1) AS false_neg,
    (true_pos + true_neg) / count(*) AS accuracy,
    avg(-ln(greatest(if(survived = 1, probability, 1 - probability), 1e-15))) AS log_loss
FROM {{_usable_scores}}
GROUP BY model_name, stage
