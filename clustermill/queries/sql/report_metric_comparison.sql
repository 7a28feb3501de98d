-- uses: records, bars
SELECT * FROM bars
