SELECT * FROM downloaded_zones
