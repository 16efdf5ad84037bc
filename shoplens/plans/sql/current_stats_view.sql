SELECT * FROM stream_flagship
