SELECT * FROM clean_profile
