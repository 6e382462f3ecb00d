-- uses: delivered_work
SELECT * FROM delivered_work
