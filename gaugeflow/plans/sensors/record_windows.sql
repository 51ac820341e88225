-- Each two-sensor record in each of its ten sliding windows.
-- uses: sensor_records
SELECT r.*,
    make_timestamp((ts - k) * 1000000) AS window_start,
    make_timestamp((ts - k + 10) * 1000000) AS window_end
FROM (SELECT *, unnest(range(10)) AS k FROM sensor_records) r
