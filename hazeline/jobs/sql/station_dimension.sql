FROM typed_stations
