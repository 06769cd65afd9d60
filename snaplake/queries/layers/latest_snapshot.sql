SELECT * FROM newest_rows
