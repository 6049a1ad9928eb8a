SELECT DISTINCT l.seq AS location_seq, p.seq AS person_seq, l.person_id, person_name, place
FROM valid_locations AS l
LEFT JOIN valid_persons AS p ON p.person_id = l.person_id
    AND abs(epoch_us(p.arrived_at) - epoch_us(l.arrived_at)) <= 100_000_000
