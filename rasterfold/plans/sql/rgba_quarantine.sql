SELECT image_id, y, x, r, g, b, a FROM rgba_pixels WHERE (r, g, b, a) NOT IN ((255, 255, 255, 255), (0, 0, 0, 255), (0, 0, 0, 0))
