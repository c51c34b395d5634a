-- uses: developer_report
SELECT * FROM developer_report
