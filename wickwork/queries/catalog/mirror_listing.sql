SELECT * FROM mirror_objects
