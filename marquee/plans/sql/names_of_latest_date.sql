-- Names registered on the latest registration date, as stored.
SELECT name FROM name_registry
WHERE execution_date = strftime((SELECT max(try_strptime(execution_date, '%d-%m-%Y')) FROM name_registry), '%d-%m-%Y')
