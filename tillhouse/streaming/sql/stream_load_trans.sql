SELECT * EXCLUDE (arrived_at) FROM good_trans
