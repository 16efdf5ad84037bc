SELECT * FROM flagship
