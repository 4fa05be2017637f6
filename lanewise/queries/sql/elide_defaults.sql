SELECT nullif(time, '') AS time, nullif(station_id, 0) AS station_id, nullif(district, 0) AS district,
       nullif(freeway, 0) AS freeway, nullif(direction, '') AS direction, nullif(lane_type, '') AS lane_type,
       nullif(station_length, 0) AS station_length, nullif(samples, 0) AS samples,
       nullif(percentage_observed, 0) AS percentage_observed, nullif(total_flow, 0) AS total_flow,
       nullif(average_occupancy, 0) AS average_occupancy, nullif(average_speed, 0) AS average_speed,
       [CASE WHEN lane IS NOT NULL THEN {
            samples: nullif(lane.samples, 0), flow: nullif(lane.flow, 0),
            average_occupancy: nullif(lane.average_occupancy, 0), average_speed: nullif(lane.average_speed, 0),
            observed: nullif(lane.observed, false)} END FOR lane IN coalesce(lanes, [])] AS lanes,
       publish_time
FROM readings
