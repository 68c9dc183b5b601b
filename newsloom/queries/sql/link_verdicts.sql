-- The stored link checks with their verdict as a boolean.
SELECT *, coalesce(lower(ok) IN ('true', '1', 'yes'), false) AS passed FROM past_link_checks
