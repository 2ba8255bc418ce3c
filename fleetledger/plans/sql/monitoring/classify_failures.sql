WITH staged AS {{staged_history}}
SELECT * FROM {{incidents_of_staged}}
