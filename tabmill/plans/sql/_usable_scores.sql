-- Each successful score of a known passenger once, with the outcome.
SELECT DISTINCT score_id, model_name, stage, fold, passenger_id, probability, survived
FROM logged_scores JOIN prepared_passengers USING (passenger_id)
WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability) AND survived IN (0, 1)
