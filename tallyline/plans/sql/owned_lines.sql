-- The creditable lines of both periods, credited to today's owners, without any cutoff.
-- uses: creditable_lines, current_owners
SELECT *, coalesce(lower(owner), '未指定') AS salesperson
FROM creditable_lines LEFT JOIN current_owners USING (platform, owner_site, owner_key)
