SELECT * FROM dimension
