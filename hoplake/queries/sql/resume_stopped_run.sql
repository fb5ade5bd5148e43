WITH
-- include: layers
SELECT * FROM gold
