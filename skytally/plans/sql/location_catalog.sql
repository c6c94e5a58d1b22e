SELECT name, country, lat, lon FROM poll_points
