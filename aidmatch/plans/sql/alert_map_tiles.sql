-- with: alerts
SELECT zoom::INT AS zoom, floor(2 ^ zoom * (affected_longitude + 180) / 360)::BIGINT AS tile_x,
       floor(2 ^ zoom * (1 - asinh(tan(radians(affected_latitude))) / pi()) / 2)::BIGINT AS tile_y,
       count(*) AS alerts, avg(affected_latitude) AS latitude, avg(affected_longitude) AS longitude
FROM alerts, range(5, 16) t(zoom)
WHERE abs(affected_latitude) <= 85 AND affected_longitude < 180
GROUP BY ALL
