-- Every surname on a saved form against every active child's full name.
SELECT t.term, kid.id AS child_id, kid.site_id
FROM (SELECT DISTINCT last_name AS term FROM child_records) t
JOIN children kid ON kid.is_active AND contains(lower(kid.first_name || ' ' || kid.last_name), lower(t.term))
