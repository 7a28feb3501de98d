-- uses: records, heatmaps
SELECT * FROM heatmaps
