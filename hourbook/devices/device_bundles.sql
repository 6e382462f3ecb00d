-- uses: tidy_devices
WITH RECURSIVE tested AS (
    SELECT DISTINCT * FROM tidy_devices WHERE response_id IS NOT NULL
), bounds AS (
    SELECT count(DISTINCT response_id) AS baskets, greatest(5, 0.002 * baskets) AS needed FROM tested
), grown AS (
    SELECT response_id, [device] AS devices
    FROM tested
    QUALIFY count(*) OVER (PARTITION BY device) >= (SELECT needed FROM bounds)
    UNION ALL
    SELECT response_id, list_append(devices, device)
    FROM grown JOIN tested USING (response_id)
    WHERE device > devices[-1]
    QUALIFY count(*) OVER (PARTITION BY devices, device) >= (SELECT needed FROM bounds)
)
SELECT devices, count(*) AS responses, count(*) / (SELECT baskets FROM bounds) AS support
FROM grown
WHERE len(devices) > 1
GROUP BY devices
