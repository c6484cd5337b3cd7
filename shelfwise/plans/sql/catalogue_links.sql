-- Catalogue link of every title record.
SELECT id, record_num, 'https://catalog.example.org/record/C__Rb' || record_num AS link
FROM record_metadata WHERE record_type_code = 'b'
