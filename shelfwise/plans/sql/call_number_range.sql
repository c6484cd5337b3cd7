-- 092$a call numbers in the TV-series text range.
SELECT DISTINCT record_id, content AS call_number FROM subfield
WHERE marc_tag = '092' AND tag = 'a' AND content >= '791.4572' AND content < '791.4573'
