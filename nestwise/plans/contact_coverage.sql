-- Active children missing a usable contact, primary contact or pickup.
WITH c AS (
  SELECT child_id, count(*) AS n, bool_or(priority = 1) AS has_primary
  FROM emergency_contacts WHERE regexp_matches(name, '\S') GROUP BY child_id),
p AS (SELECT child_id, count(*) AS n FROM authorised_pickups WHERE regexp_matches(name, '\S') GROUP BY child_id),
k AS (
  SELECT ch.id AS child_id, ch.site_id, COALESCE(c.n, 0) AS contacts, COALESCE(p.n, 0) AS pickups,
    list_filter([CASE WHEN COALESCE(c.n, 0) = 0 THEN 'no_contact' END,
                 CASE WHEN NOT COALESCE(c.has_primary, false) THEN 'no_primary' END,
                 CASE WHEN COALESCE(p.n, 0) = 0 THEN 'no_pickup' END], lambda x: x IS NOT NULL) AS issues
  FROM children ch LEFT JOIN c ON c.child_id = ch.id LEFT JOIN p ON p.child_id = ch.id
  WHERE ch.is_active)
SELECT child_id, site_id, CAST(contacts AS BIGINT) AS contacts, CAST(pickups AS BIGINT) AS pickups, issues
FROM k WHERE len(issues) > 0
