SELECT * FROM level_members
