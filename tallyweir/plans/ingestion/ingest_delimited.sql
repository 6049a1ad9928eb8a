SELECT 'person_lines' AS feed, seq, person_id AS key_id, NULL::TIMESTAMPTZ AS ts,
    person_name AS text_value, NULL::BIGINT AS number
FROM valid_persons
UNION ALL SELECT 'location_lines', seq, person_id, NULL, place, NULL FROM valid_locations
UNION ALL SELECT 'keyed_number_lines', seq, key_id, NULL, NULL, value FROM valid_keyed_numbers
UNION ALL SELECT 'timed_number_lines', seq, NULL, ts, NULL, value FROM valid_timed_numbers
UNION ALL SELECT 'number_lines', NULL, NULL, NULL, NULL, number FROM even_odd_routing
