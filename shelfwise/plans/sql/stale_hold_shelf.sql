-- Copies on the hold shelf for more than seven days on 2014-06-30.
SELECT i.id, 'i' || m.record_num || 'a', c.best_title,
       (SELECT any_value(h.pickup_location_code) FROM holds h WHERE h.id = r.hold_id),
       r.hold_id, r.changed_gmt, DATE '2014-06-30' - CAST(r.changed_gmt AS DATE) AS days_waiting
FROM item_record i
JOIN (SELECT * FROM hold_status_history WHERE status IN ('i', 'b', 'j')
      QUALIFY row_number() OVER (PARTITION BY item_record_id ORDER BY changed_gmt DESC, id DESC) = 1) r
  ON r.item_record_id = i.id
LEFT JOIN record_metadata m ON m.id = i.id AND m.record_type_code = 'i'
LEFT JOIN {copy_properties} c ON c.item_record_id = i.id
WHERE i.item_status_code = '!' AND days_waiting > 7
