SELECT * FROM panel WHERE date = (SELECT max(date) FROM panel)
