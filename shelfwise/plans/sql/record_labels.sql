-- Printed label of every record.
SELECT id, record_type_code, record_num, record_type_code || record_num || 'a' AS label FROM record_metadata
