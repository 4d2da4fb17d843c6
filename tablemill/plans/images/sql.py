"""Independent DuckDB SQL reference queries for the image jobs, used to verify the Spark results."""

GREY_PIXEL_ARRAYS = "SELECT image_id, label, list_value(*COLUMNS('^pixel[0-9]+$')) AS pixels FROM grey_images"

GREY_IMAGE_PACK = f"""
SELECT image_id, label, 28 AS height, 28 AS width, 1 AS channels, pixels::FLOAT[] AS pixels
FROM ({GREY_PIXEL_ARRAYS})
WHERE list_count(pixels) = 784
  AND image_id IS DISTINCT FROM (SELECT max(image_id) FROM grey_images WHERE label IS NOT NULL)
"""

IMAGE_NORMALIZE = """
SELECT image_id, label,
       list(((value / 255::DOUBLE - [0.485, 0.456, 0.406][place % 3 + 1]::DOUBLE)
             / [0.229, 0.224, 0.225][place % 3 + 1]::DOUBLE)::FLOAT ORDER BY place % 3, place) AS tensor
FROM (
    SELECT image_id, label, unnest(pixels) AS value, unnest(range(3072)) AS place FROM colour_images
    WHERE len(pixels) = 3072 AND list_count(pixels) = 3072 AND list_min(pixels) >= 0 AND list_max(pixels) <= 255
)
GROUP BY 1, 2
"""
