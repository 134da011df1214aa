SELECT image_id, norm, [if(norm = 0, x, x / norm) FOR x IN v] AS unit_vector
FROM (
    SELECT image_id, embedding::DOUBLE[] AS v, sqrt(coalesce(list_sum([x::DOUBLE * x FOR x IN embedding]), 0)) AS norm
    FROM digit_images
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
