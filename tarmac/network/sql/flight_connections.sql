SELECT
    inbound.flight_id,
    count(onward.flight_id) AS nb_connections,
    count(DISTINCT onward.destination) AS nb_destinations,
    first(onward.flight_id ORDER BY onward.departs, onward.flight_id) AS next_flight_id,
    min(date_sub('minute', inbound.arrives, onward.departs)) AS wait_min
FROM timed_flights inbound
LEFT JOIN timed_flights onward
    ON onward.origin = inbound.destination
    AND onward.destination <> inbound.origin
    AND onward.departs >= inbound.arrives + INTERVAL 45 MINUTE
    AND onward.departs <= inbound.arrives + INTERVAL 360 MINUTE
WHERE inbound.origin IS NOT NULL AND inbound.destination IS NOT NULL
GROUP BY ALL
