SELECT * EXCLUDE (arrived_at, file_name, line_no) FROM good_costs
