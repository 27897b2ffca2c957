SELECT * FROM route_distances
