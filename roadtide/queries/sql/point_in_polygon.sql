SELECT geo_point_2d, c_qu FROM containing SEMI JOIN segments USING (geo_point_2d)
