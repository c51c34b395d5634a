-- uses: site_report
SELECT period, section, bucket, refund_amount FROM site_report
