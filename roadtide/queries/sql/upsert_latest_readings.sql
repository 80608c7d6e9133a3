SELECT iu_ac, ts, measure::DOUBLE AS k, geo_point_2d, received_at FROM latest_versions
