SELECT c_qu, i::INT AS vertex_no, y1 AS lat, x1 AS lon FROM edges
