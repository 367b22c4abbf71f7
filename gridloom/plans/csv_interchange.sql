-- The grid point table, unchanged.
SELECT * FROM grid_points
