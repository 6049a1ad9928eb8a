SELECT person_id, person_name, place FROM valid_persons JOIN valid_locations USING (person_id)
