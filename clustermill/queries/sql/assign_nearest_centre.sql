-- uses: points, nearest_centres
SELECT * FROM nearest_centres
