-- US airports, every record kept as it is.
SELECT * FROM airport_records WHERE country = 'US'
