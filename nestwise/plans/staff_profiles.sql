-- Every staff member with available weekdays ascending, repeats kept.
SELECT s.id, s.site_id, s.first_name, s.last_name, s.dob, s.phone, s.email, s.job_title, s.qualifications,
  s.access_ni_number, s.access_ni_issue_date, s.access_ni_expiry_date, s.access_ni_status, s.is_active,
  COALESCE((SELECT list(a.day_of_week ORDER BY a.day_of_week) FROM staff_availability a WHERE a.staff_id = s.id),
           []::INTEGER[]) AS available_days
FROM staff s
