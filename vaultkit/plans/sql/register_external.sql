SELECT * FROM airline
