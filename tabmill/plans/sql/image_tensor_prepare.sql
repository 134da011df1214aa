WITH scaled AS (
    SELECT *, [if(max_pixel = 0, 0, pixel / max_pixel)::FLOAT FOR pixel IN pixels] AS shades
    FROM (SELECT *, max(list_max(pixels)) OVER () AS max_pixel FROM {{_whole_images}})
)
SELECT image_id, max_pixel,
    [[[x, x, x] FOR x IN shades[28 * r + 1:28 * r + 28]] FOR r IN range(28)] AS tensor,
    CASE WHEN digit BETWEEN 0 AND 9 THEN [(k = digit)::INT FOR k IN range(10)] END AS label_flags
FROM scaled
