-- Bands with a hiring rate per entity and location.
SELECT DISTINCT entity_function, location, band FROM rate_card
