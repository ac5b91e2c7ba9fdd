-- The service cycles that rest on at least forty visits.
-- uses: service_cycles
FROM service_cycles WHERE visits >= 40
