-- Runs of at least two consecutive hours that are each used less than a tenth, grown hour by hour.
-- uses: utilization_heatmap
WITH RECURSIVE idle AS (FROM utilization_heatmap WHERE utilization < 0.1),
runs AS (
    SELECT stylist_id, iso_weekday, hour_of_day AS from_hour, hour_of_day + 1 AS until_hour,
           available_minutes AS available, booked_minutes AS booked
    FROM idle
    ANTI JOIN (SELECT stylist_id, iso_weekday, hour_of_day + 1 AS hour_of_day FROM idle)
        USING (stylist_id, iso_weekday, hour_of_day)
    UNION ALL
    SELECT stylist_id, iso_weekday, from_hour, until_hour + 1, available + available_minutes, booked + booked_minutes
    FROM runs JOIN idle USING (stylist_id, iso_weekday)
    WHERE hour_of_day = until_hour
)
SELECT DISTINCT ON (stylist_id, iso_weekday, from_hour) stylist_id, iso_weekday, from_hour, until_hour,
       available - booked AS idle_minutes, booked / available AS utilization
FROM runs
WHERE until_hour - from_hour >= 2
ORDER BY until_hour DESC
