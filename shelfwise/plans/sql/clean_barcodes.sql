-- Copy barcodes without spaces, with the stored length.
SELECT record_id, field_content AS raw, replace(field_content, ' ', '') AS barcode,
       CAST(length(field_content) AS INTEGER) AS length
FROM varfield WHERE varfield_type_code = 'b'
