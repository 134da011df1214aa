SELECT * FROM digit_images WHERE len(pixels) = 784 AND list_count(pixels) = 784
