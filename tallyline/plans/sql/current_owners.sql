-- The valid owner rows in force.
-- uses: monthly_owners
SELECT * EXCLUDE (owner_month) FROM monthly_owners WHERE owner_month = '202402'
