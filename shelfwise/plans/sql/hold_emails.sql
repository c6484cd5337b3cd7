-- Holds paired with every e-mail address of their patron.
SELECT h.id AS hold_id, h.patron_record_id, e.content AS email
FROM holds h JOIN subfield_view e
  ON e.record_id = h.patron_record_id AND e.record_type_code = 'p' AND e.field_type_code = 'z'
