-- uses: billing_report
SELECT * FROM billing_report
