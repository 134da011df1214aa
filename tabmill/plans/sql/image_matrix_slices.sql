SELECT image_id,
    pixels[28 * 14 + 1:28 * 15] AS middle_row,
    [pixels[28 * r + 15] FOR r IN range(28)] AS middle_column,
    list_sum([pixels[29 * r + 1] FOR r IN range(28)])::BIGINT AS trace,
    [[pixels[28 * r + c + 1] FOR c IN range(12, 17)] FOR r IN range(12, 17)] AS block,
    [[if(c = 12, 5, if(r = 16, 1, pixels[28 * r + c + 1])) FOR c IN range(12, 17)] FOR r IN range(12, 17)] AS stamped,
    [[if(r = c, pixels[28 * r + c + 1], 0) FOR c IN range(12, 17)] FOR r IN range(12, 17)] AS diagonal_only
FROM {{_whole_images}}
