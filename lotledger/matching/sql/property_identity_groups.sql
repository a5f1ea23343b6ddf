-- Each property id with the least id that a chain of shared addresses leads to.
WITH RECURSIVE sightings AS (
    SELECT property_id, postcode, suburb, street_name, street_number, count(*) AS n
    FROM ${stage_sales} WHERE property_id <> '' GROUP BY ALL
), links AS (
    SELECT DISTINCT a.property_id, b.property_id AS other
    FROM sightings a JOIN sightings b USING (postcode, suburb, street_name, street_number)
), reach AS (
    SELECT property_id, property_id AS other FROM sightings
    UNION
    SELECT reach.property_id, links.other FROM reach JOIN links ON reach.other = links.property_id
)
SELECT reach.property_id, min(other) AS group_id, count(DISTINCT other) AS group_size, sum(n)::BIGINT AS group_sales
FROM (SELECT DISTINCT * FROM reach) reach JOIN sightings ON other = sightings.property_id
GROUP BY ALL
