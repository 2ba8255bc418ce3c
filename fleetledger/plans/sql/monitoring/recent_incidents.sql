WITH staged AS {{stage_failures}}
SELECT * FROM {{incidents_of_staged}}
