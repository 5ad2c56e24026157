-- uses: cancellation_hotspots
SELECT * FROM cancellation_hotspots
