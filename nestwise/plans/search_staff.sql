-- Active staff whose "first last" holds 'ma', ignoring case.
SELECT id, site_id, first_name, last_name, job_title, access_ni_status, access_ni_expiry_date
FROM staff WHERE is_active AND contains(lower(first_name || ' ' || last_name), 'ma')
