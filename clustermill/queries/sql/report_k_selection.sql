-- uses: records, curves
SELECT * FROM curves
