WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, stage, fold ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, stage, fold, probability) - 1) / 2 AS midrank
    FROM {{_usable_scores}}
)
SELECT model_name, stage, fold, count(*) AS n_scores,
    avg(((probability > 0.5)::INT = survived)::INT) AS accuracy,
    avg(-ln(greatest(if(survived = 1, probability, 1 - probability), 1e-15))) AS log_loss,
    avg(pow(probability - survived, 2)) AS mse,
    (sum(midrank * survived) - sum(survived) * (sum(survived) + 1) / 2)
        / nullif(sum(survived) * sum(1 - survived), 0) AS auc,
    avg(1 - survived) AS zero_accuracy,
    CASE WHEN min(survived) < max(survived) THEN 0.5::DOUBLE END AS zero_auc
FROM ranked
GROUP BY model_name, stage, fold
