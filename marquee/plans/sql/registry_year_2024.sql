-- Registry documents with year 2024.
SELECT doc_id, execution_date, name, year FROM name_registry WHERE year = '2024'
