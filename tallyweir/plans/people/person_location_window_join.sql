SELECT to_timestamp(floor(epoch(p.arrived_at) / 100) * 100) AS window_start,
    person_id, person_name, place, format('({},{},{})', person_id, person_name, place) AS line
FROM valid_persons AS p JOIN valid_locations AS l USING (person_id)
WHERE floor(epoch(p.arrived_at) / 100) = floor(epoch(l.arrived_at) / 100)
