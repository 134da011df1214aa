WITH scores AS {{_usable_scores}}, scoped AS (
    SELECT model_name, 'fold' AS scope, fold, probability, survived FROM scores WHERE stage = 'valid'
    UNION ALL
    SELECT model_name, 'pooled', 0, probability, survived FROM scores WHERE stage = 'valid'
    UNION ALL
    SELECT model_name, 'ensemble', 0, round(avg(probability), 8), survived
    FROM scores
    WHERE stage = 'test'
    GROUP BY model_name, passenger_id, survived
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, scope, fold ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, scope, fold, probability) - 1) / 2 AS midrank
    FROM scoped
), areas AS (
    SELECT model_name, scope, count(*) AS n,
        (sum(midrank * survived) - sum(survived) * (sum(survived) + 1) / 2)
        / nullif(sum(survived) * sum(1 - survived), 0) AS auc
    FROM ranked
    GROUP BY model_name, scope, fold
), rated AS (
    SELECT model_name, max(auc) FILTER (scope = 'pooled') AS pooled_auc,
        avg(auc) FILTER (scope = 'fold') AS mean_fold_auc,
        coalesce(max(n) FILTER (scope = 'ensemble'), 0) AS n_test,
        max(auc) FILTER (scope = 'ensemble') AS ensemble_auc
    FROM (SELECT DISTINCT model_name FROM scores) LEFT JOIN areas USING (model_name)
    GROUP BY model_name
)
SELECT *, (row_number() OVER (ORDER BY pooled_auc DESC NULLS LAST, model_name))::INT AS model_rank FROM rated
