SELECT * FROM declared_attributes
