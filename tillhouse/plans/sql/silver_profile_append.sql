SELECT * FROM stored_profiles
UNION ALL
SELECT * FROM clean_profile
