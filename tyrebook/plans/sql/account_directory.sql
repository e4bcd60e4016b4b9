-- Users of existing businesses keyed by trimmed, lower-cased email.
SELECT u.id AS user_id, u.business_id,
       lower(regexp_replace(u.email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS email, u.full_name,
       b.business_name, coalesce(nullif(b.status, ''), 'active') AS status,
       coalesce(nullif(b.status, ''), 'active') = 'suspended' AS suspended
FROM users u JOIN businesses b ON b.id = u.business_id
