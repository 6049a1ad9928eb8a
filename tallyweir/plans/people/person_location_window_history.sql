SELECT * FROM person_location_window_join
